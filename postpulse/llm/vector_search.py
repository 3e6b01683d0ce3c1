"""Exact inner-product search, score at a time.

Vectors are dealt to shards, and every shard meets all queries. A shard keeps
the best rows so far of each query and reads its vectors once, in blocks.
Within a block the components form segments by descending quantised impact, and
a search adds one segment after another to the scores of a whole set of queries.
After each segment the components still to come bound every score. The search
stops once these bounds prove all but a few rows worse than the best so far;
those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, read_corpus, rows_of

BLOCK = 8192             # vectors searched together
SHARD = 2 * BLOCK        # vectors of a task at least, if there are so many
QUERIES = 512            # queries searched together
HELD = 1 << 24           # components of the queries that a task holds
#: Lower edges of the impact segments, as shares of a block's largest impact.
IMPACTS = (0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.0)
RESCORED = 0.02          # stop when this share of rows may still be among the best
FIRST = 256              # rows scored exactly for the first bounds
PROBED = 16              # every so many blocks, segments are added one by one from the first
_NONE = np.iinfo(np.int64).min + 1  # score of a place not taken yet
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_vectors(ids: pa.Array, lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components ``floor(1024 * x)`` of lists of one size, without those that hold null or non-finite ones."""
    x = np.floor(1024 * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(ids), size)
    usable = np.isfinite(x).all(axis=1)
    return ids.to_numpy()[usable], x[usable]


def segments_of(x: np.ndarray, edges: tuple[float, ...]) -> list[np.ndarray]:
    """Components of a block by impact. A further column makes the sum of the first segments an upper bound of the score.

    What is still to come is at most the product of both lengths; the bound also
    covers the rounding of single-precision products.
    """
    impact, high, before, found = np.abs(x), np.inf, 0.0, []
    rest = (x * x).sum(axis=1)
    rounding = 2.5e-7 * (x.shape[1] + 16) * np.sqrt(rest) + 1e-30
    for low in edges:
        segment = np.where((impact >= low) & (impact < high), x, 0.0)
        rest = np.maximum(rest - (segment * segment).sum(axis=1), 0) if low else np.zeros(len(x))
        bound = np.sqrt(rest) * (1 + 1e-6) + rounding
        found.append(np.column_stack([segment, bound - before]).astype(np.float32))
        high, before = low, bound
    return found


class BestRows:
    """The ``k`` best rows so far of each of some queries, all vectors being of one length."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), _NONE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.blocks = self.start = 0

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Search one block of rows for all queries.

        Segments before the one at which the last block's search stopped are added at once.
        """
        first = max(FIRST, 2 * self.k) if not self.blocks else 0
        start = self.start if self.blocks % PROBED else 0
        top = np.abs(x).max(initial=0) or 1.0
        segments = segments_of(x[first:] / top, IMPACTS[start:])
        whole, stops = x.astype(np.int64), [len(IMPACTS) - 1]
        for at in range(0, len(self.queries), QUERIES):
            q = self.queries[at:at + QUERIES]
            asked = q.astype(np.int64)
            if first:
                self._merge(at, asked, ids, whole, *np.divmod(np.arange(len(q) * len(x[:first])), len(x[:first])))
            if len(x) > first:
                longest = np.abs(q).max(initial=0) or 1.0
                scaled = q / longest
                scaled = np.column_stack([scaled, np.sqrt((scaled * scaled).sum(axis=1)) * (1 + 1e-6)]).astype(np.float32)
                kth = self.scores[at:at + QUERIES, -1]
                needed = np.where(kth == _NONE, -np.inf, (kth - 1e-6 * np.abs(kth)) / top / longest).astype(np.float32)[:, None]
                scores = 0.0
                for stop, segment in enumerate(segments, start):
                    scores = scores + scaled @ segment.T
                    possible = scores >= needed
                    if np.count_nonzero(possible) <= RESCORED * possible.size:
                        break
                stops.append(stop)
                query, row = np.divmod(np.flatnonzero(possible), possible.shape[1])
                self._merge(at, asked, ids, whole, query, row + first)
        self.start, self.blocks = min(stops), self.blocks + 1

    def _merge(self, at: int, asked: np.ndarray, ids: np.ndarray, x: np.ndarray, query: np.ndarray, row: np.ndarray,
               step: int = 1 << 14) -> None:
        """Score pairs of a query and a row exactly, and keep the best."""
        scores, best = self.scores[at:at + len(asked)], self.ids[at:at + len(asked)]
        for i in range(0, len(query), step):
            j, r = query[i:i + step], row[i:i + step]
            score = np.einsum("nd,nd->n", asked[j], x[r])
            kept = (score >= scores[j, -1]) & (ids[r] != self.query_ids[at + j])
            j, r = j[kept], r[kept]
            of = np.concatenate([np.repeat(np.arange(len(asked)), self.k), j])
            score = np.concatenate([scores.ravel(), score[kept]])
            found = np.concatenate([best.ravel(), ids[r]])
            order = np.lexsort((found, -score, of))
            of, score, found = of[order], score[order], found[order]
            rank = np.arange(len(of)) - np.searchsorted(of, of)
            kept = rank < self.k
            scores[of[kept], rank[kept]], best[of[kept], rank[kept]] = score[kept], found[kept]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.queries), BLOCK):
            scores = self.scores[at:at + BLOCK]
            query, place = np.nonzero(scores != _NONE)
            yield from rows_of(_FOUND, [self.query_ids[at + query], self.ids[at + query, place], scores[query, place]])


def searcher(k: int):
    """Function of a task's rows ``unit, size, is_row, vec_id, embedding``, in this order: of each unit first queries, then rows."""

    def search(batches):
        unit, queries, rows, held, best = None, [], [], 0, None

        def joined(parts):
            ids, x = zip(*parts)
            parts.clear()
            return np.concatenate(ids), np.concatenate(x)

        for b in batches:
            keys = np.column_stack([b.column(i).cast(pa.int64()).to_numpy() for i in range(3)])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for low, high in zip(edges, edges[1:]):
                *key, is_row = keys[low].tolist()
                if key != unit:
                    if best and rows:
                        best.add(*joined(rows))
                    if best:
                        yield from best.rows()
                    unit, best, held = key, None, 0
                    queries.clear()
                    rows.clear()
                if is_row and not queries and not best:
                    continue
                part = whole_vectors(b.column(3)[low:high], b.column(4)[low:high], key[1])
                if not is_row:
                    queries.append(part)
                    continue
                best = best or BestRows(*joined(queries), k)
                rows.append(part)
                held += len(part[0])
                if held >= BLOCK:
                    best.add(*joined(rows))
                    held = 0
        if best and rows:
            best.add(*joined(rows))
        if best:
            yield from best.rows()

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of highest inner product for each query.

    Scores are integers of components times 1024, rounded down; ties go to the
    smaller ``vec_id``. A row is no candidate for a query of its own id, and
    only vectors of equal length are compared. A vector that is null, or has a
    null or non-finite component, is left out.
    """
    def usable(df):
        return df.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL")

    asked = usable(queries.dropDuplicates(["vec_id"]))
    components = asked.select(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    groups = components // HELD + 1  # each is searched for by itself, so that its queries fit in a task
    shards = min(vectors.count() // SHARD + 1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(df, group, shard, is_row):
        return (df.withColumn("group", group).withColumn("shard", shard)
                .select((F.col("group") * shards + F.col("shard")).cast("int").alias("unit"), F.size("embedding").alias("size"),
                        F.lit(is_row).alias("is_row"), "vec_id", "embedding"))

    def any_of(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    units = (dealt(asked, one_of(groups), any_of(shards), 0).unionByName(dealt(usable(vectors), any_of(groups), one_of(shards), 1))
             .repartitionById(groups * shards, F.col("unit")).sortWithinPartitions("unit", "size", "is_row"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (units.transform(in_batches, searcher(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector of the ``embeddings`` table."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
