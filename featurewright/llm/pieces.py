"""SentencePiece encoding and decoding with vectorised merge rounds.

The distinct words of many texts lie one after another in flat symbol arrays. In each round every
word finds its best-ranked pair of neighbouring symbols and merges all leftmost occurrences of it at
once; words without a pair leave the arrays, and the rounds end when none is left. Where one of these
merges would create a pair that comes first, that word merges its leftmost occurrence only, so the
result is that of merging one pair after another.

The merges of a word never depend on other words, because no piece has a blank after another
character. Results are therefore remembered per word.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurewright.llm.words import WordResults, release_memory

BLANK = "▁"
#: A symbol takes 21 bits of a pair's key, and a piece 21 bits below its rank.
_SHIFT = np.int64(21)
#: Rank of a pair that no piece joins.
_NONE = np.int64(1) << 40

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))

#: Words whose ids are remembered, and rows encoded at once: both bound the memory of a worker.
HELD_WORDS, ROWS = 200_000, 1000


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        spec, norm = model.trainer_spec, model.normalizer_spec
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if (spec.model_type != spec.BPE or not spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or any(re.search(f"[^{BLANK}]{BLANK}", p) for p in normal)):
            raise ValueError(f"{path}: only byte-pair models with byte fallback, a blank in front, no normalisation "
                             "and no blank inside a piece are supported")
        self.begin, self.end = spec.bos_id, spec.eos_id
        self.size = len(model.pieces)
        #: Symbols are the ids of pieces, and beyond them the characters that are no piece.
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        byte_id = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_ids = np.array([byte_id[b] for b in range(256)], np.int64)
        _, ranks = np.unique([-p.score for p in model.pieces], return_inverse=True)
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                halves = [int(self.symbol[ord(h)]) if len(h) == 1 else normal.get(h) for h in (piece[:cut], piece[cut:])]
                if None not in halves:
                    pairs[halves[0] << int(_SHIFT) | halves[1]] = int(ranks[i]) << int(_SHIFT) | i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_values = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        said = {kinds.NORMAL: lambda p: p.piece.replace(BLANK, " ").encode(), kinds.CONTROL: lambda p: b"",
                kinds.UNKNOWN: lambda p: spec.unk_surface.encode(), kinds.BYTE: lambda p: bytes([int(p.piece[1:-1], 16)])}
        self.spoken = [said[p.type](p) for p in model.pieces]
        self.silent = {i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        apart = not any("\n" in p and len(p) > 1 for p in normal)
        self.split_words = re.compile(r" +[^ \n]*|[^ \n]+|\n" if apart else r" +[^ ]*").findall
        self.words = WordResults(self.encode_words, limit=HELD_WORDS)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged piece of each pair in one number; ``_NONE`` where no piece joins them."""
        key = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_values[at], _NONE << _SHIFT)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers. Blanks stand for the piece's blank."""
        chars = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbol, word = self.symbol[chars], np.repeat(np.arange(len(words)), size)
        never = _NONE << _SHIFT
        pair = np.full(len(symbol), never)
        inner = np.flatnonzero(word[:-1] == word[1:])
        pair[inner] = self.rank(symbol[inner], symbol[inner + 1])
        done_symbols, done_words = [], []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(pair, starts), length)
            over = best == never
            if over.any():
                done_symbols.append(symbol[over])
                done_words.append(word[over])
                symbol, word, pair, best = (x[~over] for x in (symbol, word, pair, best))
                if not len(symbol):
                    break
            at = self._leftmost(np.flatnonzero(pair >> _SHIFT == best >> _SHIFT), symbol, word, pair)
            symbol[at] = pair[at] & ((1 << int(_SHIFT)) - 1)
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            symbol, word, pair, changed = (x[stays] for x in (symbol, word, pair, changed))
            changed[:-1] |= changed[1:]
            redo = np.flatnonzero(changed)
            pair[redo] = never
            redo = redo[redo < len(symbol) - 1]
            redo = redo[word[redo] == word[redo + 1]]
            pair[redo] = self.rank(symbol[redo], symbol[redo + 1])
        if not done_words:
            return [b""] * len(words)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._ids(np.concatenate(done_symbols)[order], word[order], len(words))

    def _leftmost(self, hits: np.ndarray, symbol: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The pairs to merge now: of overlapping ones every other from the left, and the first alone
        in words where a merge would create a pair that comes before the rest."""
        run = np.flatnonzero(np.r_[True, np.diff(hits) > 1])
        offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
        at = hits[offset % 2 == 0]
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if first.all():
            return at
        merged = pair[at] & ((1 << int(_SHIFT)) - 1)
        after = symbol.copy()
        after[at] = merged
        before = np.where(np.isin(at - 2, at), at - 2, at - 1)
        inside = (at > 0) & (word[np.maximum(before, 0)] == word[at])
        left = np.where(inside, self.rank(after[np.maximum(before, 0)], merged), _NONE << _SHIFT)
        next_ = np.minimum(at + 2, len(symbol) - 1)
        inside = (at + 2 < len(symbol)) & (word[next_] == word[at])
        right = np.where(inside, self.rank(merged, symbol[next_]), _NONE << _SHIFT)
        unsafe = np.minimum(left, right) >> _SHIFT <= pair[at] >> _SHIFT
        return at[first | ~np.isin(word[at], word[at[unsafe]])]

    def _ids(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> list[bytes]:
        """Piece ids per word; characters that are no piece become the ids of their UTF-8 bytes."""
        char = symbol - self.size
        width = np.where(char < 0, 1, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF))
        ids, word = np.repeat(symbol, width), np.repeat(word, width)
        odd = np.flatnonzero(np.repeat(char >= 0, width))
        if len(odd):
            text = (char[char >= 0]).astype(np.uint32).tobytes().decode("utf-32-le")
            ids[odd] = self.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        ends = np.searchsorted(word, np.arange(n_words), side="right").tolist()
        flat = ids.astype("<u4").tobytes()
        return [flat[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text with begin and end id, as little-endian unsigned 32-bit integers."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        split = self.split_words
        for parts in self.words.of_texts(texts, lambda t: split(" " + t.replace(BLANK, " ")) if t else []):
            yield b"".join([begin, *parts, end])

    def decode(self, ids: bytes) -> str:
        """The text of ids; control ids are silent and the blank put in front when encoding goes."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        first = next((i for i in numbers if i not in self.silent), None)
        text = b"".join(map(self.spoken.__getitem__, numbers))
        if first is not None and self.spoken[first][:1] == b" ":
            text = text[1:]
        return text.decode("utf-8", errors="each_byte")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_documents(docs: DataFrame, model_path: str, keep: Sequence[str] = ("ids", "decoded")) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); other columns are ignored. Result, one row
    per row of ``docs``: ``doc_id``, ``n_tokens``, the SHA-256 digests ``ids_sha256`` and ``decoded_sha256``, and those of ``ids``
    (little-endian unsigned 32-bit integers, begin and end id included) and ``decoded`` that ``keep`` names.
    An empty text has the begin and end id only. ``model_path`` must be readable on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    wide = {name: {"ids": "binary", "decoded": "string"}[name] for name in keep}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            length, of_ids, of_text, held = [], [], [], {name: [] for name in keep}
            for ids in model.encode_texts([t or "" for t in batch["text"].to_pylist()]):
                decoded = model.decode(ids)
                length.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(decoded.encode()).hexdigest())
                for name in keep:
                    held[name].append(ids if name == "ids" else decoded)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(length, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_text, pa.string())} | {
                name: pa.array(values, pa.binary() if name == "ids" else pa.string()) for name, values in held.items()})
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(encode, ", ".join([
        f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", *(f"{n} {t}" for n, t in wide.items())]))
