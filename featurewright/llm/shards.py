"""Token-id shards stored as wavelet matrices.

A shard holds the ids of consecutive documents as bit-planes: the highest bits of all ids come first, then the
ids are parted by that bit, and so on down. With the number of set bits before every block, the planes
answer without unpacking the shard: the id at a place, how often an id occurs before a place, and
where its k-th occurrence is. One row of a Parquet file is one shard, so any store that Spark
reads and writes will do, and reading one shard touches only its row.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from featurewright.llm.words import RUN_CHARS, WordResults, runs, texts_of
from featurewright.workspace import run_folder, write_table

#: Bits between two stored counts.
BLOCK = 512
#: A word of Latin letters (not İ, whose small form holds a mark), and the ASCII marks that may follow.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-/:-@\[-`{-~]*)")

SHARD = ("shard int, n_tokens long, doc_ids binary, doc_tokens binary, width int, "
         "planes array<binary>, zeros array<long>, counts array<binary>")


class WaveletMatrix:
    """Ids as bit-planes, highest bit first, with counts of set bits before each block."""

    def __init__(self, n: int, planes: list[np.ndarray], zeros: list[int], counts: list[np.ndarray]):
        self.n, self.planes, self.zeros, self.counts = n, planes, zeros, counts

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        planes, zeros, counts = [], [], []
        for shift in range(width - 1, -1, -1):
            bit = (ids & ids.dtype.type(1 << shift)).astype(bool)
            plane = np.packbits(bit, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % (BLOCK // 8)))
            planes.append(plane)
            ones = np.bitwise_count(plane).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32))
            # Several times as fast as ids[bit] where set and unset bits alternate.
            unset = np.compress(~bit, ids)
            zeros.append(len(unset))
            ids = np.concatenate([unset, np.compress(bit, ids)])
        return cls(len(ids), planes, zeros, counts)

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before a place."""
        block, plane = at // BLOCK, self.planes[level]
        whole, rest = divmod(at % BLOCK, 8)
        start = block * (BLOCK // 8)
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[start:start + whole]).sum())
        return ones + (int(plane[start + whole] & ((1 << rest) - 1)).bit_count() if rest else 0)

    def __getitem__(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 8]) >> at % 8 & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before a place, by default in the whole shard."""
        low, high = self._range(value, self.n if end is None else end)
        return high - low

    def _range(self, value: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, low), self._ones(level, high)
            if value >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def find(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of an id, counted from 0."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            raise IndexError(f"id {value} occurs {high - low} times")
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self.zeros[level] if one else at, bool(one))
        return at

    def _select(self, level: int, k: int, one: bool) -> int:
        """The place of the k-th set or unset bit of a plane."""
        before = self.counts[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * (BLOCK // 8)
        bits = np.unpackbits(self.planes[level][start:start + BLOCK // 8], bitorder="little") == one
        return block * BLOCK + int(np.flatnonzero(bits)[k - before[block]])

    def ids(self) -> np.ndarray:
        """All ids, put together from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        value = np.zeros(self.n, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(value)
            above[np.flatnonzero(~bit)] = value[:self.zeros[level]]
            above[np.flatnonzero(bit)] = value[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            value = above
        return value


def read_shard(row: dict) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, ids per document and the matrix of one stored shard."""
    matrix = WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]], row["zeros"],
                           [np.frombuffer(c, "<u4") for c in row["counts"]])
    return np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["doc_tokens"], "<i8"), matrix


class WordTokenizer:
    """Ids of whole texts from a ``tokenizers`` file, remembered per word where white space only parts words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.dtype = np.dtype("<u2" if self.width <= 16 else "<u4")
        self.by_word = not self.tokenizer.encode(" \t\r\n \n", add_special_tokens=False).ids
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id ends a run of letters or of marks; never, if the vocabulary does not tell.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.has_ends = bool(self.ends.any())
        self.words = WordResults(self._encode_words)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        batch = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(e.ids, self.dtype).tobytes() for e in batch)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words. Those of letters alone are encoded many at a time and cut where a token
        ends a word; a batch that does not cut as expected goes word by word."""
        plain = [w for w in words if w.isalpha()] if self.has_ends else []
        found: dict[str, bytes] = {}
        groups = [plain[start:start + 1000] for start in range(0, len(plain), 1000)]
        for own, flat in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends[np.frombuffer(flat, self.dtype)]) + 1
            if len(ends) == len(own):
                cuts = (ends * self.dtype.itemsize).tolist()
                found.update(zip(own, [flat[a:b] for a, b in zip([0, *cuts], cuts)]))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self._encode(rest)))
        return [found[w] for w in words]

    def _parts(self, words: list[str]) -> tuple[list[str], list[str]]:
        """Latin letters and the ASCII marks behind them, which are encoded apart; any other word whole."""
        if not self.has_ends:
            return words, [""] * len(words)
        matches = map(LETTERS_AND_MARKS.fullmatch, words)
        parts = [m.groups() if m else (w, "") for m, w in zip(matches, words)]
        return [a for a, _ in parts], [b for _, b in parts]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._encode([t.decode() for t in texts])
            return
        for run in runs(texts, 8 * RUN_CHARS):
            # Arrow numbers the distinct words and puts their ids together again, so Python sees each word of a run once.
            words = pc.ascii_split_whitespace(pa.array(run, pa.large_string()))
            numbered = words.flatten().dictionary_encode()
            letters, marks = self._parts(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())
            known = self.words.learn({*letters, *marks}).__getitem__
            ids = pa.array(list(map(add, map(known, letters), map(known, marks))), pa.large_binary()).take(numbered.indices)
            _, starts, data = ids.buffers()
            cuts = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
            data = memoryview(data or b"")
            yield from (data[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Encode every whole text and write its ids, ``end_id`` last, to shards in ascending ``doc_id`` order.

    ``docs`` has an integer ``doc_id`` (null counts as the smallest number) and ``text`` (null counts as
    empty: the end id alone); other columns are ignored. Rows that repeat a ``doc_id`` are stored one
    after another. There are ``shards`` shards of about as many documents each, by default two for every
    shuffle partition; a shard is built in one task. An empty table gives no shard.
    """
    spark = docs.sparkSession
    shards = shards or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 100 * shards)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64)) if shards > 1 else np.zeros(0, np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)), pa.int32()), "doc_id": ids,
                "ids": pa.array([x + end for x in tokenizer.encode(texts_of(batch["text"]))], pa.binary())})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        shard, held = None, []
        for batch in batches:
            numbers = batch["shard"].to_numpy()
            starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else []
            for start, stop in zip(starts, [*starts[1:], len(numbers)]):
                if held and numbers[start] != shard:
                    yield pack(shard, held, tokenizer)
                    held = []
                shard = int(numbers[start])
                held.append(batch.slice(start, stop - start))
        if held:
            yield pack(shard, held, tokenizer)

    def pack(shard: int, held: list[pa.RecordBatch], tokenizer: WordTokenizer) -> pa.RecordBatch:
        texts = [x for b in held for x in b["ids"].to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // tokenizer.dtype.itemsize
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), tokenizer.dtype), tokenizer.width)
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "n_tokens": matrix.n, "width": tokenizer.width,
            "doc_ids": np.concatenate([b["doc_id"].to_numpy() for b in held]).astype("<i8").tobytes(),
            "doc_tokens": lengths.astype("<i8").tobytes(), "planes": [p.tobytes() for p in matrix.planes],
            "zeros": matrix.zeros, "counts": [c.astype("<u4").tobytes() for c in matrix.counts],
        }], pa.schema([("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()),
                       ("doc_tokens", pa.binary()), ("width", pa.int32()), ("planes", pa.list_(pa.binary())),
                       ("zeros", pa.list_(pa.int64())), ("counts", pa.list_(pa.binary()))]))

    packed = (docs.select("doc_id", "text").mapInArrow(encode, "shard int, doc_id long, ids binary")
                  .repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(build, SHARD))
    return write_table(packed, path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Per stored document ``doc_id``, ``start`` (ids before it in all shards), ``n_tokens`` and ``ids_crc32``,
    the checksum of its ids as little-endian unsigned 32-bit integers."""
    sizes = sorted(shards.select("shard", "n_tokens").collect())
    first = dict(zip([s for s, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                doc_ids, lengths, matrix = read_shard(row)
                ids, ends = matrix.ids().astype("<u4"), np.cumsum(lengths)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min),
                    "start": pa.array(ends - lengths + first[row["shard"]]),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crc, pa.int64())})

    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the shards to a new folder and return what :func:`read_documents` reads from them."""
    return read_documents(write_shards(docs, tokenizer_path, run_folder(docs.sparkSession, "token_shards"), end_id))
