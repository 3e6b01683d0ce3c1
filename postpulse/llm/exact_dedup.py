"""Exact document deduplication behind a two-pass Bloom filter.

The first pass hashes every whole text and marks the filter; the second looks
each hash up. Only hashes that may be repeated are shuffled, as rows of an id
and a digest; all others pass straight through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeat_filter import may_repeat, repeat_table, used_slots
from postpulse.llm.tables import in_batches, raw_texts, read_corpus, stored

FILTER_BITS = 27  # a 16 MB table
_SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def one_space(text: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    text = text.translate(_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text with white-space runs as one space."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary())])

    def digests(batches):
        for b in batches:
            found = [hashlib.sha256(one_space(t)).digest() for t in raw_texts(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, digests, "doc_id long, digest binary")


def _heads(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in column.to_pylist()), np.uint64)


def equal_text_groups(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: the id that stays of its group of equal texts, and the group's size.

    Columns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest id
    stays. A null text counts as an empty one. Rows that repeat a ``doc_id``
    share its decision; rows without an id stay only where no equal text has one.
    """
    hashed = stored(text_digests(docs), "text-digests")
    spark, bits = docs.sparkSession, filter_bits
    used = hashed.select("digest").transform(in_batches,
        lambda batches: used_slots((_heads(b.column(0)) for b in batches), bits),
        "segment int, used binary, again binary")
    table = spark.sparkContext.broadcast(repeat_table(used, bits))

    def flag(batches):
        for b in batches:
            maybe = may_repeat(table.value, _heads(b.column(1)), bits)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(maybe.astype(bool))],
                                             names=["doc_id", "digest", "maybe"])

    flagged = hashed.transform(in_batches, flag, "doc_id long, digest binary, maybe boolean")
    repeated = flagged.where("maybe").select("doc_id", "digest")
    groups = repeated.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = flagged.where("not maybe").select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    both = repeated.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size").unionByName(alone)
    return both.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies of an equal text; columns unchanged."""
    dropped = equal_text_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def exact_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return equal_text_groups(read_corpus(spark, data_dir))
