"""Ranking posts within a group, safe for skewed groups.

Two strategies give the same ranks (1, 2, ... with no gaps or ties, the
order being total):

* ``N`` up to Spark's window-group limit: ``row_number()`` over the group with a
  filter ``rank <= N``. Spark inserts a partial window-group limit before the
  shuffle, so each map task sends at most ``N`` rows per group, however large
  the group.
* Otherwise (all ranks kept): a global range-partitioned sort on
  ``(group, order...)``. A hot group is split across many tasks; each task
  numbers its rows, and a small per-(partition, group) summary gives each
  task the count of the group's rows in earlier partitions. Range bounds
  are sampled anew whenever the sort is recomputed, so the numbered rows
  are checkpointed once to the shared checkpoint folder; the summary and the
  final ranks both read that copy, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import work_dir

#: Up to this rank Spark limits each group before the shuffle.
WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
ROUND_PLACES = 7

SORTS = ("hot", "top", "new", "controversial", "rising")


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int = 0,
                rank_col: str = "rank") -> DataFrame:
    """Rank rows of each group by ``order``; keep ranks ``<= n`` when ``n > 0``."""
    groups = list(groups)
    if 0 < n <= int(df.sparkSession.conf.get(WINDOW_LIMIT_SETTING, "1000")):
        w = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    ranked = _range_rank(df, groups, order, rank_col)
    return ranked.where(F.col(rank_col) <= n) if n > 0 else ranked


def _range_tag(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Globally sort by ``keys`` into range slices, number rows, checkpoint once.

    Adds ``__part`` (the slice) and ``__pos`` (increasing within a slice).
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(parts, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("__part", F.spark_partition_id())
            .withColumn("__pos", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def _carry_join(tagged: DataFrame, summary: DataFrame, groups: list[str], carried: list[str]) -> DataFrame:
    s = summary.select(F.col("__part").alias("__spart"), *[F.col(g).alias(f"__s_{g}") for g in groups],
                       *carried)
    cond = F.col("__part") == F.col("__spart")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__s_{g}"))
    return tagged.join(s, cond, "inner").drop("__spart", *[f"__s_{g}" for g in groups])


def _range_rank(df: DataFrame, groups: list[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = _range_tag(df, keys)
    summary = (tagged.groupBy("__part", *groups)
               .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    ranked = _carry_join(tagged, summary, groups, ["__first", "__before"])
    rank = (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("__part", "__pos", "__first", "__before")


def spaced_ids(df: DataFrame, start: int, out_col: str = "index") -> DataFrame:
    """Number rows above ``start``, each partition in steps of the number of partitions.

    Every partition has numbers of its own, so no pass counts rows first. The
    numbers rise from 1 on within a partition and may have gaps; the highest is
    about the size of the largest partition times their number. ``df`` must be
    deterministic (persist it first when its source is not).
    """
    place = F.monotonically_increasing_id()  # the partition above 33 bits of the row's place in it
    step = df.rdd.getNumPartitions()
    return (df.withColumn("__place", place)
            .withColumn(out_col, start + 1 + F.shiftright("__place", 33) + F.col("__place").bitwiseAND((1 << 33) - 1) * step)
            .drop("__place"))


def prefix_max_before(df: DataFrame, groups: Sequence[str], order_col: str, value_col: str,
                      out_col: str) -> DataFrame:
    """Greatest ``value_col`` among earlier rows (smaller ``order_col``) of the same group.

    Null for a group's first row. Skew-safe: the rows are range-sorted into
    slices (a hot group spans many), each slice scans its own rows, and a
    small per-(slice, group) summary carries the maximum of earlier slices.
    """
    groups = list(groups)
    keys = [F.col(g).asc_nulls_last() for g in groups] + [F.col(order_col).asc()]
    tagged = _range_tag(df, keys)
    local = (Window.partitionBy("__part", *groups).orderBy("__pos")
             .rowsBetween(Window.unboundedPreceding, -1))
    scanned = tagged.withColumn("__local", F.max(value_col).over(local))
    summary = tagged.groupBy("__part", *groups).agg(F.max(value_col).alias("__slice_max"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__carry", F.max("__slice_max").over(earlier))
    joined = _carry_join(scanned, summary, groups, ["__carry"])
    return (joined.withColumn(out_col, F.greatest("__local", "__carry"))
            .drop("__part", "__pos", "__local", "__carry"))


def hot_key(score: Column, created_seconds: Column) -> Column:
    """``sign(score) * log10(max(|score|, 1)) + created / 45000``, rounded."""
    raw = (F.signum(score) * F.log10(F.greatest(F.abs(score), F.lit(1)).cast("double"))
           + created_seconds / F.lit(45000.0))
    return F.round(raw, ROUND_PLACES)


def controversial_key(ups: Column, downs: Column) -> Column:
    """``(ups + downs) ** (min / max)`` when both are positive, else 0, rounded."""
    both = (ups > 0) & (downs > 0)
    raw = F.pow(ups.cast("double") + downs.cast("double"),
                F.least(ups, downs).cast("double") / F.greatest(ups, downs).cast("double"))
    return F.round(F.when(both, raw).otherwise(F.lit(0.0)), ROUND_PLACES)


def rising_key(score: Column, age_hours: Column) -> Column:
    return F.round(score.cast("double") / F.greatest(age_hours, F.lit(1.0)), ROUND_PLACES)


def default_as_of(archive: DataFrame) -> Column:
    """Latest ``fetched_at`` of the archive, as a scalar subquery."""
    return archive.select(F.max("fetched_at")).scalar()


def with_sort_key(posts: DataFrame, sort: str, as_of: Column | None = None,
                  keep_all: bool = False) -> tuple[DataFrame, str | None]:
    """Add the key column ``__key`` of ``sort`` to archive-shaped current posts.

    ``created_utc`` is epoch seconds (double). Returns the frame and the name
    of the key column to report (``None`` for ``top`` and ``new``, whose keys
    are existing columns). Rising ranks only posts 0 to 24 hours old at
    ``as_of``: the others are dropped, or with ``keep_all`` kept with
    ``__eligible`` false (every other sort sets ``__eligible`` true then).
    """
    def done(df: DataFrame, name: str | None):
        if keep_all and "__eligible" not in df.columns:
            df = df.withColumn("__eligible", F.lit(True))
        return df, name

    if sort == "top":
        return done(posts.withColumn("__key", F.col("score").cast("double")), None)
    if sort == "new":
        return done(posts.withColumn("__key", F.col("created_utc")), None)
    if sort == "hot":
        return done(posts.withColumn("__key", hot_key(F.col("score"), F.col("created_utc"))), "hot")
    if sort == "controversial":
        return done(posts.withColumn("__key", controversial_key(F.col("ups"), F.col("downs"))),
                    "controversial")
    if sort == "rising":
        if as_of is None:
            raise ValueError("rising needs as_of")
        age = (F.unix_micros(as_of).cast("double") / 1e6 - F.col("created_utc")) / 3600.0
        recent = (age >= 0) & (age <= 24)
        keyed = posts.withColumn("__key", rising_key(F.col("score"), age))
        if keep_all:
            return keyed.withColumn("__eligible", F.coalesce(recent, F.lit(False))), "rising"
        return keyed.where(recent), "rising"
    raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")


def stack_sort_keys(posts: DataFrame, sorts: Sequence[str], as_of: Column | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per post and sort with that sort's key: ``subreddit, id, *keep, sort, __key``.

    Every sort's key is computed from the same row, so the posts are read
    and shuffled once for all sorts; rising keeps only posts 0 to 24 hours
    old at ``as_of``.
    """
    keyed = posts
    entries = []
    for sort in sorts:
        keyed, _ = with_sort_key(keyed, sort, as_of, keep_all=True)
        keyed = keyed.withColumnRenamed("__key", f"__key_{sort}").withColumnRenamed("__eligible", f"__ok_{sort}")
        entries.append(F.struct(F.lit(sort).alias("sort"), F.col(f"__key_{sort}").alias("key"),
                                F.col(f"__ok_{sort}").alias("ok")))
    stacked = keyed.select("subreddit", "id", *keep, F.explode(F.array(*entries)).alias("__s"))
    return (stacked.where(F.col("__s.ok"))
            .select("subreddit", "id", *keep, F.col("__s.sort").alias("sort"), F.col("__s.key").alias("__key")))


def sort_order() -> list[Column]:
    """Ranking order of keyed posts: key descending (nulls last), then id."""
    return [F.col("__key").desc_nulls_last(), F.col("id").asc_nulls_last()]


def rank_posts(posts: DataFrame, sort: str, n: int = 0, as_of: Column | None = None,
               group: str = "subreddit") -> DataFrame:
    """Rank current posts within each ``group`` by ``sort``; ties go to the smaller id."""
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    keyed, key_name = with_sort_key(posts, sort, as_of)
    ranked = rank_within(keyed, [group], sort_order(), n)
    cols = [group, "id", "rank"] + ([F.col("__key").alias(key_name)] if key_name else [])
    return ranked.select(*cols)
