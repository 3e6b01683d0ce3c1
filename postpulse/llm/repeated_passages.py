"""Removing passages that an earlier document already has.

The method is that of longest-previous-factor arrays: with all suffixes in
order, the nearest suffixes of smaller documents before and after a position
tell whether an earlier document repeats what starts there. Only matches of at
least ``length`` bytes count, so suffixes are ordered by their first ``length``
bytes, and both neighbours merge into one question: is the smallest document
of the run of equal prefixes an earlier one?

To order suffixes on many machines, each position is dealt by the smallest hash
of the short strings inside its window: equal windows have equal hashes, and
neighbouring windows mostly share theirs and travel as one piece. Pieces whose
hash certainly occurs once never leave their task. Where very many pieces share
a hash, as around a short line that most documents have, each window is dealt by
a hash of all its bytes, and a task hands it on for its smallest document only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeat_filter import may_repeat, repeat_table, used_slots
from postpulse.llm.tables import in_batches, raw_texts, read_corpus, rows_of, stored

LENGTH = 50
GRAM = 16            # bytes of the strings hashed inside a window
FILTER_BITS = 29     # a 64 MB table
SCANNED = 1 << 21    # window starts looked at together
ORDERED = 1 << 22    # bytes of pieces whose suffixes are ordered together
KNOWN_PIECES = 500_000
KNOWN_WINDOWS = 200_000
CROWDED = 10_000     # pieces of one hash, from which on its windows are dealt one by one
SAMPLED = 16         # one in so many documents is looked at to find such hashes
_PIECES = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                     ("piece", pa.binary())])
_PIECES_DDL = "key long, doc_id long, start long, stop long, piece binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the smallest hash of a 16-byte string in it."""
    eight = _words(data)
    h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += eight[8:]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    wanted, width = length - GRAM + 1, 1
    while 2 * width <= wanted:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[:len(h) - (wanted - width)], h[wanted - width:])


def _runs(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts with one key: data, keys, first and last start (exclusive), row, row's offset."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] - offsets[0] < length:
        return
    whole = np.frombuffer(texts.buffers()[2], np.uint8)[:offsets[-1]]
    for low in range(int(offsets[0]), int(offsets[-1]) - length + 1, SCANNED):
        data = whole[low:low + SCANNED + length - 1]
        keys = window_keys(data, length)
        valid = np.ones(len(keys), bool)
        ends = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(data))] - low
        across = (ends[:, None] - np.arange(1, length)).ravel()
        valid[across[(across >= 0) & (across < len(keys))]] = False
        new = np.r_[True, (keys[1:] != keys[:-1]) | (valid[1:] != valid[:-1])]
        # A window that begins a document starts a run, even where no window crosses its edge.
        new[ends[(ends >= 0) & (ends < len(keys))]] = True
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(keys)]
        inside = valid[first]
        first, last = first[inside], last[inside]
        row = np.searchsorted(offsets, first + low, side="right") - 1
        yield data, keys[first], first, last, row, offsets[row] - low


def crowded_keys(docs: DataFrame, table, length: int, bits: int, crowded: int, sampled: int) -> np.ndarray:
    """Keys of more than about ``crowded`` pieces. A key missed or added here changes no result."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def count(batches):
        for b in batches:
            for _, keys, *_ in _runs(b.column(0), length):
                yield from rows_of(schema, list(np.unique(keys[may_repeat(table.value, keys, bits)].view(np.int64), return_counts=True)))

    found = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sampled)) == 0).select("text").transform(in_batches, count, "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > crowded / sampled))
    return found.toArrow().column("key").to_numpy()


class _Windows:
    """Single windows of one task, each kept for its smallest document; all later ones are settled."""

    def __init__(self):
        self.least: dict[bytes, tuple[int, list[int]]] = {}

    def add(self, window: bytes, doc: int, start: int) -> Iterator[tuple[int, int]]:
        """Document and start of what is settled now."""
        least, starts = self.least.get(window, (None, []))
        if least is None or doc < least:
            self.least[window] = doc, [start]
            yield from ((least, s) for s in starts)
        elif doc == least:
            starts.append(start)
        else:
            yield doc, start

    def rows(self) -> Iterator[pa.RecordBatch]:
        found = [(xxhash.xxh3_64_intdigest(w) - (1 << 63), doc, s, s + len(w), w) for w, (doc, starts) in self.least.items() for s in starts]
        self.least.clear()
        yield from rows_of(_PIECES, list(zip(*found)) or [[]])


def _pieces(docs: DataFrame, table, length: int, bits: int, crowded: np.ndarray) -> DataFrame:
    """Pieces that may occur in several documents; a piece that this task saw in an earlier one is settled here."""

    def pieces(batches):
        seen: dict[bytes, int] = {}
        windows, many = _Windows(), set(crowded.tolist())
        for b in batches:
            ids = b.column(0).fill_null(-1).to_pylist()
            for data, keys, first, last, row, offset in _runs(b.column(1), length):
                maybe = may_repeat(table.value, keys, bits)
                raw, out = data.tobytes(), ([], [], [], [], [])
                for key, a, z, r, o in zip(*(x[maybe].tolist() for x in (keys.view(np.int64), first, last, row, offset))):
                    piece, doc = raw[a:z + length - 1], ids[r]
                    if key in many:
                        for w in range(a, z):
                            for d, start in windows.add(raw[w:w + length], doc, w - o):
                                for column, value in zip(out, (d, d, start, start + length, None)):
                                    column.append(value)
                        continue
                    head = xxhash.xxh3_128_digest(piece)
                    known = seen.get(head)
                    if known is not None and known < doc:
                        piece = None
                    else:
                        if len(seen) >= KNOWN_PIECES:
                            seen.clear()
                        seen[head] = doc
                    for column, value in zip(out, (key, doc, a - o, z - o + length - 1, piece)):
                        column.append(value)
                yield from rows_of(_PIECES, list(out))
                if len(windows.least) > KNOWN_WINDOWS:
                    yield from windows.rows()
        yield from windows.rows()

    return docs.transform(in_batches, pieces, _PIECES_DDL)


def repeated_starts(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece index and position of each window that a piece of a smaller document also has."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
    starts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), starts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = within + (np.cumsum(sizes) - sizes)[piece]
    eight = _words(data)
    offsets = [*range(0, length - 8, 8), length - 8]
    mixed = np.zeros(len(at), np.uint64)
    for o in offsets:
        mixed = (mixed ^ eight[at + o]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    # Windows whose hash is alone have no match; the others are put in suffix order.
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    shared = order[np.r_[False, same] | np.r_[same, False]]
    if not len(shared):
        return shared, shared
    columns = [eight[at[shared] + o].byteswap() for o in offsets]
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    shared = shared[order]
    owner = docs[piece[shared]]
    smallest = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.sort(shared[smallest < owner])
    return piece[later], within[later]


def _spans(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])

    def settled(rows: pa.Table):
        docs, starts = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        piece, at = repeated_starts(rows.column("piece").to_pylist(), docs, length)
        if len(piece):
            new = np.r_[True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)]
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]
            base = starts[piece[first]]
            yield from rows_of(schema, [docs[piece[first]], base + at[first], base + at[last] + length])

    def spans(batches):
        held, size = [], 0
        for b in batches:
            known = b.filter(b.column(4).is_null())
            if known.num_rows:
                yield pa.RecordBatch.from_arrays(known.columns[1:4], schema=schema)
            b = b.filter(b.column(4).is_valid())
            if not b.num_rows:
                continue
            held.append(b)
            size += b.column(4).nbytes
            if size > ORDERED:
                rows = pa.Table.from_batches(held)
                keys = rows.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                yield from settled(rows.slice(0, cut)) if cut else ()
                held = rows.slice(cut).combine_chunks().to_batches()
                size = 0
        if held:
            yield from settled(pa.Table.from_batches(held))

    return spans


def repeated_spans(docs: DataFrame, length: int = LENGTH, filter_bits: int = FILTER_BITS,
                   crowded: int = CROWDED, sampled: int = SAMPLED) -> DataFrame:
    """``doc_id, start, stop``: byte ranges covered by strings that a document with a smaller id also has.

    Every string of ``length`` bytes counts; ranges of one document may overlap.
    A null text is empty. Rows that repeat a ``doc_id`` count as one document.
    """
    texts, bits = docs.select(F.col("doc_id").cast("long"), "text"), filter_bits
    used = texts.select("text").transform(in_batches,
        lambda batches: used_slots((run[1] for b in batches for run in _runs(b.column(0), length)), bits),
        "segment int, used binary, again binary")
    table = docs.sparkSession.sparkContext.broadcast(repeat_table(used, bits))
    many = crowded_keys(texts, table, length, bits, crowded, sampled)
    return (_pieces(texts, table, length, bits, many).repartition("key").sortWithinPartitions("key")
            .transform(in_batches, _spans(length), "doc_id long, start long, stop long"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the spans, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join([*kept, text[at:]]), runs


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what remains."""
    docs = read_corpus(spark, data_dir).select(F.col("doc_id").cast("long"), "text")
    spans = stored(repeated_spans(docs), "passage-spans")
    by_doc = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def digests(batches):
        for b in batches:
            out = [[], [], [], []]
            for text, starts, stops in zip(raw_texts(b.column(1)), b.column(2).to_pylist(), b.column(3).to_pylist()):
                kept, runs = cut_spans(text, list(zip(starts, stops))) if starts else (text, 0)
                for column, value in zip(out, (len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest())):
                    column.append(value)
            yield from rows_of(schema, [b.column(0), *out])

    return docs.join(by_doc, "doc_id", "left").transform(in_batches,
        digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
