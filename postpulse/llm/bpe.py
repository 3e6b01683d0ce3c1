"""Byte-level BPE as a streaming transducer with bounded lookahead.

A merge can undo a token boundary only through a chain of merges of ever
higher priority, so the merge list fixes how many bytes after a position can
still change the tokens before it. :func:`lookahead` computes that number.
The encoder reads a piece of text in chunks, emits the tokens that lie further
than this from the chunk's end, and goes on from the last emitted boundary, so
its memory doesn't depend on the length of the text. Decoding feeds the bytes
of each token to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, raw_texts, read_corpus, rows_of

CHUNK = 4096          # bytes of one piece encoded at a time, lookahead not counted
TEXT_SLICE = 1 << 18  # characters of a text split into pieces at a time
CACHED_PIECES = 400_000
LONG_PIECE = 64        # longer pieces are streamed and not cached
#: Splits text into pieces that merges never cross: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = 1 << 40  # the rank of a pair that never merges
_OTHER_SPACE = re.compile(r"[^\S \n]")
_SAFE_CUT = regex.compile(r"(?<=\S)\s")


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain}
    signs.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)})
    return signs


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a position that can still change the tokens that end before it.

    ``reach[t]`` bounds how far beyond its own end one must read to know whether
    a token ``t`` is still free when the merge at hand runs. A merge extends it by
    what its right part needs; merges of lower priority cannot matter any more.
    """
    reach: dict[bytes, int] = {}
    most = 0
    for left, right in merges:
        a, b = reach.get(left, 0), reach.get(right, 0)
        whole = max(b, a - len(right), 0)
        reach[left] = max(a, len(right) + b)
        reach[right] = max(b, a - len(right))
        reach[left + right] = max(reach.get(left + right, 0), whole)
        most = max(most, reach[left], reach[right])
    return most


class Tokenizer:
    """Encoder and decoder for a byte-level BPE vocabulary file."""

    def __init__(self, path: str, chunk: int = CHUNK):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        signs = _byte_signs()
        as_bytes = lambda token: bytes(signs[c] for c in token)
        vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in signs for c in t)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.merged = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.rank_of = {a << 17 | b: rank for (a, b), (rank, _) in self.merged.items()}
        self.token_of = [token for _, token in self.merged.values()]
        self.lookahead = lookahead(merges)
        self.chunk = max(chunk, *map(len, vocab))
        self.cache = _Pieces(self)
        self.words = _Words(self.cache)

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece: merge the pair of highest priority, leftmost first, until none is left."""
        ids = [self.single[b] for b in piece]
        if len(ids) < 300:
            rank_of, token_of = self.rank_of.get, self.token_of
            ranks = [rank_of(a << 17 | b, _NONE) for a, b in zip(ids, ids[1:])]
            while ranks and (best := min(ranks)) < _NONE:
                i = ranks.index(best)
                ids[i] = token_of[best]
                del ids[i + 1], ranks[i]
                if i < len(ranks):
                    ranks[i] = rank_of(ids[i] << 17 | ids[i + 1], _NONE)
                if i:
                    ranks[i - 1] = rank_of(ids[i - 1] << 17 | ids[i], _NONE)
            return ids
        merged = self.merged
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merged[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merged]
        heapq.heapify(heap)
        while heap:
            rank, token, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= n or merged.get((ids[i], ids[j])) != (rank, token):
                continue
            ids[i], ids[j] = token, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (found := merged.get((ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (*found, k))
        return [i for i in ids if i is not None]

    def stream(self, piece: bytes) -> Iterator[int]:
        """Tokens of a piece of any length, each as soon as no later byte can change it."""
        start, width = 0, self.chunk + self.lookahead
        while len(piece) - start > width:
            at, stable = start, start + self.chunk
            for token in self.merge(piece[start:start + width]):
                if at + len(self.bytes_of[token]) > stable:
                    break
                at += len(self.bytes_of[token])
                yield token
            start = at
        yield from self.merge(piece[start:])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self._encode(p)
                            for i, p in enumerate(parts))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if "  " not in text and "\n \n" not in text and not text.endswith("\n ") and not _OTHER_SPACE.search(text):
            # Single spaces always begin a piece, so each word is looked up with the space before it.
            first, *words = text.split(" ")
            return b"".join(map(self.cache.__getitem__, PIECES.findall(first))) + b"".join(
                map(self.words.__getitem__, words))
        out, start = [], 0
        while start < len(text):
            # A piece always ends before white space that follows another sign.
            cut = _SAFE_CUT.search(text, min(len(text), start + TEXT_SLICE))
            stop = cut.start() if cut else len(text)
            out.append(b"".join(map(self.cache.__getitem__, PIECES.findall(text[start:stop]))))
            start = stop
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become the replacement character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        lookup = self.bytes_of.__getitem__
        text = [decoder.decode(b"".join(map(lookup, numbers[i:i + TEXT_SLICE].tolist())))
                for i in range(0, len(numbers), TEXT_SLICE)]
        return "".join(text) + decoder.decode(b"", final=True)


class _Pieces(dict):
    """Encoded ids of pieces seen lately; emptied when it is full."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        if len(raw) > LONG_PIECE:
            return array("I", self.tokenizer.stream(raw)).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = array("I", self.tokenizer.merge(raw)).tobytes()
        return ids


class _Words(dict):
    """Encoded ids of a space and the signs up to the next one."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and len(word) <= LONG_PIECE // 4:
            ids = array("I", self.pieces.tokenizer.merge(b" " + word.encode())).tobytes()
        else:
            ids = b"".join(map(self.pieces.__getitem__, PIECES.findall(" " + word)))
        if len(word) <= LONG_PIECE:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _shipped(name: str) -> Tokenizer:
    """The tokenizer of a file that Spark copied to this worker."""
    return Tokenizer(SparkFiles.get(name))


def _encoded(docs: DataFrame, vocabulary: str, schema: pa.Schema, columns, ddl: str) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches):
        tokenizer = _shipped(name)
        for b in batches:
            # Documents of one batch are handed on in parts, so that ids of long texts don't pile up.
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                ids = [tokenizer.encode(t.decode("utf-8", "replace")) for t in raw_texts(part.column(1))]
                yield from rows_of(schema, [part.column(0), [len(i) // 4 for i in ids], *columns(tokenizer, ids)])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, encode, ddl)


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every whole text; a null text has no tokens.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())])
    return _encoded(docs, vocabulary, schema, lambda _, ids: [ids], "doc_id long, n_tokens long, token_ids binary")


def detokenized(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, text`` from the rows of :func:`tokenized`."""
    tokens.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def decode(batches):
        for b in batches:
            yield from rows_of(schema, [b.column(0), [_shipped(name).decode(i or b"") for i in b.column(1).to_pylist()]])

    return tokens.select(F.col("doc_id").cast("long"), "token_ids").transform(in_batches, decode, "doc_id long, text string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of each text's token ids and of the text that they decode to."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def digests(tokenizer, ids):
        return [[hashlib.sha256(i).hexdigest() for i in ids],
                [hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids]]

    return _encoded(docs, vocabulary, schema, digests,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_corpus(spark, data_dir), vocabulary)
