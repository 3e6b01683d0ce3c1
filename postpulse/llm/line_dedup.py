"""Corpus-wide line deduplication that returns bitmaps instead of text.

Every long line becomes a 128-bit hash. The hashes are range-partitioned and
sorted by hash, then document (largest first), then position, so a task meets
the copy that stays before all others and needs only the batch in its hands.
A hash that reaches the edge of a batch, as one found in very many documents
does, is settled afterwards from its document count. The answer is a compressed
bitmap of kept lines per document.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, raw_texts, read_corpus, rows_of, stored

MIN_LENGTH = 40
MIN_DOCS = 5
_BLANKS = b" \t\n\x0b\x0c\r"
_KEYS = "high long, low long, doc_id long, n_lines int, lines binary"


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or key.isascii() or len(key.decode("utf-8", "replace")) >= least)


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document and distinct long line: its hash and its positions (int32)."""
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()),
                        ("n_lines", pa.int32()), ("lines", pa.binary())])

    def keys(batches):
        for b in batches:
            heads, ids, counts, places = [], [], [], []
            for doc, text in zip(b.column(0).to_pylist(), raw_texts(b.column(1))):
                found: dict[bytes, list[int]] = {}
                lines = text.split(b"\n")
                for i, line in enumerate(lines):
                    if len(line) >= min_length and _long_enough(key := line.strip(_BLANKS).lower(), min_length):
                        found.setdefault(xxhash.xxh3_128_digest(key), []).append(i)
                for head, at in found.items():
                    heads.append(head)
                    ids.append(doc)
                    counts.append(len(lines))
                    places.append(np.array(at, np.int32).tobytes())
            both = np.frombuffer(b"".join(heads), np.int64).reshape(-1, 2)
            yield from rows_of(schema, [both[:, 0], both[:, 1], ids, counts, places])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, keys, _KEYS)


def _settle(min_docs: int):
    """Mark each sorted row: a copy to drop, or undecided at a batch's edge; others are left out."""

    def settle(batches):
        for b in batches:
            high, low = (b.column(i).to_numpy() for i in (0, 1))
            ids = b.column(2).fill_null(-1).to_numpy(zero_copy_only=False)
            new = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            group = np.cumsum(new) - 1
            new_doc = new | np.r_[True, ids[1:] != ids[:-1]]
            n_docs = np.bincount(group, weights=new_doc)
            edge = (group == 0) | (group == group[-1])
            later = ids != ids[new][group]
            keep = edge | (later & (n_docs[group] >= min_docs))
            out = pa.RecordBatch.from_arrays([*b.columns, pa.array(edge)], names=[*b.schema.names, "edge"])
            yield out.filter(pa.array(keep))

    return settle


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH, min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of kept lines for every document that loses lines.

    A line's key is the line without outer ASCII white space, A-Z in lower
    case. Keys of at least ``min_length`` characters found in at least
    ``min_docs`` documents stay only in the largest ``doc_id`` that has them.
    Returns ``doc_id, n_lines, n_dropped, keep`` (zlib-compressed bits, first
    line first); a document without a row keeps all its lines. A null text has
    one empty line; rows that repeat a ``doc_id`` count as one document.
    """
    keys = stored(line_keys(docs, min_length), "line-keys")
    order = ["high", "low", F.desc("doc_id")]
    marked = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order)
                    .transform(in_batches, _settle(min_docs), _KEYS + ", edge boolean"), "line-marks")
    edges = marked.where("edge")
    common = (edges.groupBy("high", "low").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
              .where(F.col("n") >= min_docs))
    settled = edges.join(common, ["high", "low"]).where("doc_id < last")
    drops = marked.where("not edge").select("doc_id", "n_lines", "lines").unionByName(
        settled.select("doc_id", "n_lines", "lines"))
    by_doc = drops.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_list("lines").alias("lines"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                        ("keep", pa.binary())])

    def bitmaps(batches):
        for b in batches:
            ids, counts, lines = (c.to_pylist() for c in b.columns)
            dropped, packed = [], []
            for n, parts in zip(counts, lines):
                keep = np.ones(n, bool)
                keep[np.frombuffer(b"".join(parts), np.int32)] = False
                dropped.append(n - int(keep.sum()))
                packed.append(zlib.compress(np.packbits(keep).tobytes()))
            yield from rows_of(schema, [ids, counts, dropped, packed])

    return by_doc.transform(in_batches, bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary")


def apply_bitmap(text: bytes, keep: bytes | None) -> bytes:
    """The kept lines of ``text``, joined by line feeds."""
    if keep is None:
        return text
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return b"\n".join(line for line, stays in zip(lines, bits) if stays)


def deduplicated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines, and the SHA-256 of the text that remains."""
    docs = read_corpus(spark, data_dir).select(F.col("doc_id").cast("long"), "text")
    maps = keep_bitmaps(docs).select("doc_id", "n_dropped", "keep")
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                        ("kept_sha256", pa.string())])

    def digests(batches):
        for b in batches:
            texts, keeps = raw_texts(b.column(1)), b.column(3).to_pylist()
            yield from rows_of(schema, [
                b.column(0), [t.count(b"\n") + 1 for t in texts], b.column(2).fill_null(0),
                [hashlib.sha256(apply_bitmap(t, k)).hexdigest() for t, k in zip(texts, keeps)]])

    return docs.join(maps, "doc_id", "left").transform(in_batches,
        digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
