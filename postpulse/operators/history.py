"""Versions of each post over time, from fetches and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.payload import utc_day

OBSERVED = ["title", "subreddit", "ups", "downs", "num_comments"]


def observations(archive: DataFrame, parsed: DataFrame) -> DataFrame:
    """``id, at, observed``: what was seen of each post, once per instant.

    A message counts before a fetch of the same instant, and of several
    messages the one with the greatest offset, then topic, then partition.
    """
    observed = F.struct(*OBSERVED).alias("observed")
    fetched = archive.select("id", F.col("fetched_at").alias("at"), observed, F.struct(
        F.lit(-1).cast("long").alias("offset"), F.lit("").alias("topic"), F.lit(0).alias("partition")).alias("recency"))
    sent = parsed.select("id", F.col("timestamp").alias("at"), observed,
                         F.struct("offset", "topic", "partition").alias("recency"))
    return (fetched.unionByName(sent).where(F.col("id").isNotNull())
            .groupBy("id", "at").agg(F.max_by("observed", "recency").alias("observed")))


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose observed values differ from the row before, and the first of each key."""
    before = F.lag("observed").over(Window.partitionBy(*keys).orderBy("at"))
    return rows.withColumn("same", before.eqNullSafe(F.col("observed"))).where(~F.col("same")).drop("same")


def post_versions(seen: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to`` and the observed fields of every version.

    Unchanged observations are first dropped within each day of a post, so one
    that is seen all the time reaches its last sort as little more than its versions.
    """
    daily = _changes(seen.withColumn("day", utc_day(F.col("at"))), "id", "day")
    in_time = Window.partitionBy("id").orderBy("at")
    return _changes(daily, "id").select(
        "id", F.row_number().over(in_time).alias("version"), F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"), *[F.col(f"observed.{c}").alias(c) for c in OBSERVED])
