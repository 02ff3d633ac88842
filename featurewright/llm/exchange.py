"""Questions about keys that documents share, asked for whole parts of a corpus.

Documents are dealt into parts by a hash of ``doc_id``. A part asks about each of its distinct keys once, in one
sorted array per bucket of keys; the bucket sees what all parts sent and answers every part in the same order. So a
key that a third of all documents share reaches its bucket once per part, never once per document, and
what travels is a few bytes per distinct key instead of a row. A part and a bucket are each worked on at once in one
task; their number grows with the texts, so neither outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from featurewright.llm.words import texts_of

ANSWERS = "part int, bucket int, answer binary"
#: Bytes of text that a part holds on average at most. A task takes several times as much memory.
PART_BYTES = 256 * 1024 ** 2


def in_parts(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with the part each document belongs to, and the number of buckets: at least as many as
    shuffle partitions, and half as many as parts, since a bucket holds less than the texts of a part."""
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-held // (2 * PART_BYTES)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2 * buckets)).cast("int")
    return docs.select(part.alias("part"), "doc_id", "text"), buckets


def pack(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on: those of small numbers compress to little."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    kind = np.dtype(kind)
    return np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).reshape(-1)


def documents(table: pa.Table) -> tuple[pa.Array, list[bytes]]:
    """Ids and texts of a part by ascending ``doc_id``, null first, then by text."""
    order = [("doc_id", "ascending"), ("text", "ascending")]
    table = table.take(pc.sort_indices(table, order, null_placement="at_start"))
    return table["doc_id"].combine_chunks(), texts_of(table["text"])


def ask(parts: DataFrame, buckets: int, question: Callable[..., tuple[np.ndarray, np.ndarray]],
        answer: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]],
        key: str = "<u8", detail: str = "<u4", knowing: DataFrame | None = None) -> DataFrame:
    """Ask about the keys of every part: rows of :data:`ANSWERS`.

    ``question`` returns the sorted distinct 64-bit keys of a part and a detail for each. ``answer`` gets the keys
    and details of one bucket, an array for each part, and returns an array for each part. ``key`` and
    ``detail`` are the types sent; with a 32-bit ``key`` only the low half of a key is sent. ``knowing`` are
    answers to an earlier question, which ``question`` then gets as well.
    """
    def pose(table: pa.Table, known: pa.Table | None) -> pa.Table:
        keys, details = question(table) if known is None else question(table, known)
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        ends = np.searchsorted(bucket, np.arange(buckets, dtype=np.uint64), side="right").tolist()
        keys = keys.astype(np.uint32).astype(key) if np.dtype(key).itemsize == 4 else keys.astype(key)
        details = details.astype(detail)
        spans = list(zip([0, *ends], ends))
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * buckets, pa.int32()), "bucket": pa.array(range(buckets), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "details": pa.array([pack(details[a:b]) for a, b in spans], pa.binary())})

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, key) for x in table["keys"].to_pylist()]
        answers = answer(keys, [unpack(x, detail) for x in table["details"].to_pylist()])
        return pa.table({"part": table["part"], "bucket": table["bucket"],
                         "answer": pa.array([pack(a) for a in answers], pa.binary())})

    asked = "part int, bucket int, keys binary, details binary"
    if knowing is None:
        posed = parts.groupBy("part").applyInArrow(lambda table: pose(table, None), asked)
    else:
        posed = answered(parts, knowing, pose, asked)
    return posed.groupBy("bucket").applyInArrow(reply, ANSWERS)


def answers_of(table: pa.Table, kind: str) -> list[np.ndarray]:
    """The answers to one part, by bucket; joined they follow the order of the part's keys."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["answer"].to_pylist()))
    return [unpack(a, kind) for _, a in rows]


def totals(keys: list[np.ndarray], details: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a bucket, the sum of their details, and for every key sent its place among them."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(details), len(distinct)).astype(np.int64), place


def per_part(values: np.ndarray, keys: list[np.ndarray]) -> list[np.ndarray]:
    """Cut values for all keys sent to a bucket back into parts."""
    return np.split(values, np.cumsum([len(k) for k in keys])[:-1])


def answered(parts: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Hand every part its documents and its answers."""
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(finish, schema)
