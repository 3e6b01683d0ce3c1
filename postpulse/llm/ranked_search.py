"""Exact ranked search by words, led by a small sketch of each document.

The index keeps each document's term counts and, beside them, a sketch: the
counts folded into hashed slots, each slot holding the largest. A search looks
the terms of many items up in the sketches, which bounds every score from
above, then scores documents exactly by descending bound and stops at the first
bound below an item's last place. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, raw_texts, read_corpus, rows_of, stored

SLOTS_PER_TERM = 4       # slots of a sketch for each different term, at least
MIN_SLOTS = 64
MOST = 255               # a slot of this value stands for any higher count too
ITEMS = 1024             # items searched together ...
ITEM_TERMS = 1 << 16     # ... or fewer, with about so many terms
DOCUMENTS = 1024         # documents whose bounds are computed together
RESCORED = 32            # documents scored between two looks at the last place
#: Letters, digits and everything beyond ASCII make up terms; only A-Z change case.
_SIGNS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_INDEX_DDL = "doc_id long, terms long, sketch binary, keys binary, counts binary"
_INDEX = pa.schema([("doc_id", pa.int64()), ("terms", pa.int64()), ("sketch", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_SIGNS).split()


def sketch_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Largest count in each slot; a term's slot is given by the low bits of its key."""
    sketch = np.zeros(max(MIN_SLOTS, 1 << (SLOTS_PER_TERM * len(keys)).bit_length()), np.uint8)
    rising = np.argsort(counts, kind="stable")  # of several values for one slot the last stays
    sketch[(keys[rising] & np.uint64(len(sketch) - 1)).astype(np.int64)] = np.minimum(counts[rising], MOST)
    return sketch


def indexed(docs: DataFrame) -> DataFrame:
    """The index: ``doc_id, terms`` (their number), ``sketch``, sorted ``keys`` and their ``counts``.

    A null text has no terms. Rows without an id are left out; rows that repeat
    one stand for documents of their own.
    """

    def build(batches):
        for b in batches:
            columns = [[], [], [], []]
            for text in raw_texts(b.column(1)):
                found = Counter(terms_of(text))
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                counts = np.fromiter(found.values(), np.uint32, len(found))
                order = np.argsort(keys)
                keys, counts = keys[order], counts[order]
                for column, item in zip(columns, (int(counts.sum()), sketch_of(keys, counts).tobytes(), keys.tobytes(), counts.tobytes())):
                    column.append(item)
            yield from rows_of(_INDEX, [b.column(0), *columns])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").transform(in_batches, build, _INDEX_DDL)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Items with their term counts, in blocks of bounded size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = Counter(xxhash.xxh3_64_intdigest(t) for t in terms_of((row["text"] or "").encode("utf-8", "replace")))
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
        if len(block) >= ITEMS or size >= ITEM_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _documents_per_term(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    schema = pa.schema([("term", pa.int64()), ("n", pa.int64())])

    def count(batches):
        held = np.zeros(len(vocabulary), np.int64)
        for b in batches:
            keys = np.frombuffer(b"".join(b.column(0).to_pylist()), np.uint64)
            at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
            held += np.bincount(at[vocabulary[at] == keys], minlength=len(vocabulary))
        yield from rows_of(schema, [np.flatnonzero(held), held[held > 0]])

    found = index.select("keys").transform(in_batches, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary), np.int64)
    held[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return held


class _Best:
    """The ``k`` best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.last = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores[scores > 0]], np.r_[self.ids, ids[scores > 0]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.last = int(self.scores[-1])


def _search_block(index: DataFrame, block: list[tuple[int, Counter]], total: int, all_terms: int, k: int) -> DataFrame:
    vocabulary = np.array(sorted({t for _, terms in block for t in terms}), np.uint64)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))
                        for n in _documents_per_term(index, vocabulary).tolist()], np.int64)
    wanted = [(np.searchsorted(vocabulary, np.fromiter(terms, np.uint64)), np.fromiter(terms.values(), np.int64)) for _, terms in block]
    item_ids = [item for item, _ in block]
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches):
        read = np.r_[np.arange(MOST), 1e30].astype(np.float32)
        best = [_Best(k) for _ in block]
        for b in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, b.num_rows, DOCUMENTS)):
            ids, terms, sketches, keys, counts = b.columns
            ids, some = ids.to_numpy(), terms.to_numpy() > 0
            length = 75 + 25 * terms.to_numpy() * total // all_terms
            seen = np.empty((len(vocabulary), len(ids)), np.float32)
            sizes = np.array([len(s.as_buffer()) for s in sketches])
            for size in np.unique(sizes).tolist():
                slots = (vocabulary & np.uint64(size - 1)).astype(np.int64)
                rows = np.flatnonzero(sizes == size)
                for part in np.array_split(rows, -(-len(rows) * size // (1 << 24))):
                    seen[:, part] = read[np.stack([np.frombuffer(sketches[i].as_buffer(), np.uint8) for i in part.tolist()])[:, slots]].T
            seen /= seen + (0.012 * length).astype(np.float32)
            impacts, scored = np.zeros((len(ids), len(vocabulary)), np.int64), np.zeros(len(ids), bool)
            for (at, times), top in zip(wanted, best):
                # The margin covers what single precision may have lost.
                bound = (1.0001e6 * weights[at] * times).astype(np.float32) @ seen[at] + 1
                possible = np.flatnonzero((bound >= top.last) & some)
                possible = possible[np.argsort(-bound[possible])]
                for start in range(0, len(possible), RESCORED):
                    few = possible[start:start + RESCORED]
                    few = few[bound[few] >= top.last]
                    if not len(few):
                        break
                    for i in few[~scored[few]].tolist():
                        own, n = np.frombuffer(keys[i].as_buffer(), np.uint64), np.frombuffer(counts[i].as_buffer(), np.uint32)
                        place = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
                        hit = vocabulary[place] == own
                        place, n = place[hit], n[hit].astype(np.int64)
                        impacts[i, place] = weights[place] * (1_000_000_000 * n // (1000 * n + 12 * length[i]))
                    scored[few] = True
                    top.add(impacts[few[:, None], at] @ times, ids[few])
        yield from rows_of(schema, [np.repeat(item_ids, [len(x.ids) for x in best]), np.concatenate([x.ids for x in best]),
                                    np.concatenate([x.scores for x in best])])

    return index.transform(in_batches, search, "item_id long, doc_id long, score long")


def ranked(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents of an index.

    ``items`` has ``item_id`` and ``text``; copies of an item count once, and of
    different texts for one id the first in order. A term weighs more the fewer
    documents hold it, and its repeats count less the longer the document is.
    Only scores above 0 count; equal ones are ranked by ``doc_id``. An item
    without terms has no rows.
    """
    total, all_terms = index.agg(F.count_if(F.col("terms") > 0), F.sum("terms")).first()
    once = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long")).agg(F.min("text").alias("text"))
    found = index.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    if total:
        for block in _blocks(once):
            found = found.unionByName(_search_block(index, block, total, all_terms, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for each item of the ``benchmark`` table."""
    index = stored(indexed(read_corpus(spark, data_dir)), "search-index")
    return ranked(index, read_corpus(spark, data_dir, "benchmark"))
