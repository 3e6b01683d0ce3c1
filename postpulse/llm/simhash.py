"""SimHash near-duplicate groups by bit-sliced comparison.

Documents with one fingerprint are a single node. Two fingerprints within the
radius agree in at least one of ``radius + 1`` bands, so only fingerprints that
share a band are compared. A task stores the fingerprints of a band as vertical
bit planes and counts the differing bits of many pairs at once with carry-save
counters, leaving a block once every pair in it is beyond the radius. What it
returns are links to the smallest document it connects; these are then joined
to whole groups across all bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, raw_texts, read_corpus, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK = 8192    # fingerprints of one band compared in one task at a time
QUERIES = 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: For each byte value its bits, lowest first, in the eight bytes of one word.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:len(words) - width + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], np.uint64)
    n = len(hashes)
    lanes = np.zeros((-(-n // 255) * 255, 8), np.uint64)
    lanes[:n] = _SPREAD[hashes.view(np.uint8).reshape(n, 8)]
    # Up to 255 hashes add up within one byte per bit.
    counts = lanes.reshape(-1, 255, 8).sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text as a signed long; null counts as empty."""

    def prints(batches):
        for b in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in raw_texts(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, prints, "doc_id long, print long")


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``radius`` bits (3 at most)."""
    size = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-size // 64) * 64), np.uint8)
    padded[:, :size] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    for start in range(0, size, QUERIES):
        asked = bits[start:start + QUERIES].astype(bool)
        ones = np.zeros((len(asked), planes.shape[1]), np.uint64)
        twos, fours = np.zeros_like(ones), np.zeros_like(ones)
        for bit in range(64):
            differs = planes[bit] ^ np.where(asked[:, bit, None], _ALL, np.uint64(0))
            carry = ones & differs
            ones ^= differs
            fours |= twos & carry
            twos ^= carry
            if bit % 8 == 7:
                far = fours | (twos if radius < 2 else twos & ones if radius == 2 else np.uint64(0))
                far = far | ones if radius == 0 else far
                if (far == _ALL).all():
                    break
        else:
            near = np.unpackbits((~far).view(np.uint8), axis=1, count=size, bitorder="little")
            a, b = np.nonzero(near)
            yield a + start, b


def smallest_connected(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the pairs connect it to."""
    label = np.arange(size)
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        while True:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == label).all():
                break
            label = new
    return label


def _links(radius: int):
    """Links of each run of rows with one key; rows are sorted by key and node."""
    schema = pa.schema([("node", pa.int64()), ("root", pa.int64())])

    def linked(nodes, prints):
        roots = nodes[smallest_connected(len(nodes), list(close_pairs(prints, radius)))]
        joined = roots != nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(roots[joined])], schema=schema)

    def links(batches):
        held = None
        for b in batches:
            rows = np.stack([c.to_numpy() for c in b.columns], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            for a, z in zip(np.r_[0, cuts[:-1]], cuts):
                if z - a > 1:
                    yield linked(rows[a:z, 3].copy(), rows[a:z, 4].copy().view(np.uint64))
            held = rows[cuts[-1]:] if len(cuts) else rows
        if held is not None and len(held) > 1:
            yield linked(held[:, 3].copy(), held[:, 4].copy().view(np.uint64))

    return links


def near_links(nodes: DataFrame, radius: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``node, root`` that connect all fingerprints within ``radius`` bits.

    ``nodes`` has one row per distinct ``print`` with its ``node`` id. A band
    value shared by more than ``block`` fingerprints is dealt to cells that each
    hold two parts of it, so that every pair meets in some task.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    bands = F.array(*[F.struct(F.lit(i).cast("long").alias("band"),
                               F.expr(f"shiftrightunsigned(print, {a}) & {(1 << (b - a)) - 1}L").alias("value"))
                      for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    keyed = nodes.select("node", "print", F.inline(bands))
    large = (keyed.groupBy("band", "value").count().where(F.col("count") > block)
             .select("band", "value", F.ceil(F.col("count") / (block / 2)).alias("parts")))
    part = "pmod(xxhash64(print), parts)"
    cells = F.expr(f"""CASE WHEN parts IS NULL THEN array(0L) ELSE
        transform(sequence(0L, parts - 1), p -> least(p, {part}) * parts + greatest(p, {part})) END""")
    dealt = (keyed.join(large, ["band", "value"], "left")
             .select("band", "value", F.explode(cells).alias("cell"), "node", "print"))
    key = ["band", "value", "cell"]
    return (dealt.repartition(*key).sortWithinPartitions(*key, "node")
            .transform(in_batches, _links(radius), "node long, root long"))


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node with the smallest node of its group.

    Alternates two steps that hang nodes under the smallest neighbour, first
    from the larger side of each link and then from the smaller, until nothing
    changes. The number of steps grows with the logarithm of the group size.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()

    now = stored(links.where("node <> root").distinct(), "links")
    seen = state(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").where("root <> low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        now = stored(smaller.unionByName(least.withColumnRenamed("low", "root")).distinct(), "links")
        last, seen = seen, state(now)
        if last == seen:
            break
    return now


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, its 64-bit fingerprint in hexadecimal, and the id of its group.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links lead to. Texts without
    words have fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` get the group of their fingerprint.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = connected(near_links(nodes.where("node IS NOT NULL"), radius))
    groups = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; columns unchanged."""
    dropped = near_duplicate_groups(docs, words_per_shingle, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_corpus(spark, data_dir))
