"""Purge cycles over the staging table: report what was stored since the last cycle, then remove it."""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.sentiment import Lexicon, with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.sources.tables import read_if_present
from postpulse.streaming.staging import StagingStore

CYCLE_TOTALS = T.StructType([
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_count", T.LongType()),
    T.StructField("total_ups", T.LongType()),
    T.StructField("total_downs", T.LongType()),
    T.StructField("total_num_comments", T.LongType()),
    T.StructField("cycle", T.IntegerType()),
])

CYCLE_EVENT = T.StructType([
    T.StructField("cycle", T.IntegerType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("batches", T.ArrayType(T.LongType())),
])

#: States of a cycle, in order. A purged cycle is over, whether or not it had rows to report.
PLANNED, REPORTED, PURGED = 1, 2, 3


class Cycle(NamedTuple):
    number: int
    state: int
    batches: list[int]


class CycleLog:
    """One row for each state that a cycle reached, so that a stopped cycle is finished and never begun anew."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> Cycle | None:
        events = read_if_present(self.spark, self.path, CYCLE_EVENT)
        if events is None:
            return None
        found = events.orderBy(F.desc("cycle"), F.desc("state")).first()
        return found and Cycle(found["cycle"], found["state"], list(found["batches"]))

    def write(self, cycle: Cycle) -> Cycle:
        (self.spark.createDataFrame([tuple(cycle)], CYCLE_EVENT).coalesce(1)
         .write.mode("append").parquet(self.path))
        return cycle


def report_cycle(store: StagingStore, cycle: Cycle, lexicon: Lexicon, results_path: str) -> None:
    """Write the engagement totals of a cycle's batches under its number; a repeat replaces them."""
    rows = store.read(cycle.batches)
    totals = engagement_totals(with_sentiment(rows.select("title", "ups", "downs", "num_comments"), lexicon))
    (totals.withColumn("cycle", F.lit(cycle.number))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cycle").parquet(results_path))


def run_cycles(store: StagingStore, lexicon: Lexicon, results_path: str, delay_s: float = 0.0,
               max_cycles: int | None = None) -> DataFrame:
    """Total sentiment engagement over rows stored since the last cycle, then purge them.

    Each cycle plans one snapshot (the batches in the table now), reports it
    under the cycle's number, and purges exactly those batches; rows stored
    meanwhile fall to the next cycle. Each state is logged once it is reached,
    so a cycle stopped at any point is finished by the next run and counted
    once. A snapshot without labelled titles is a cycle without totals. The loop
    stops at the first snapshot without rows. Cycle numbers continue from those
    already in ``results_path``.
    """
    log = CycleLog(store.spark, results_path.rstrip("/") + "_log")
    last = log.last()
    cycle, number = (last, last.number) if last and last.state < PURGED else (None, last.number + 1 if last else 1)
    done = 0
    while max_cycles is None or done < max_cycles:
        if cycle is None:
            present = store.batches()
            if not present:
                break
            cycle = log.write(Cycle(number, PLANNED, present))
        if cycle.state == PLANNED:
            if store.read(cycle.batches).isEmpty():
                _finish(store, log, cycle)
                break
            report_cycle(store, cycle, lexicon, results_path)
            cycle = log.write(cycle._replace(state=REPORTED))
        _finish(store, log, cycle)
        cycle, number, done = None, cycle.number + 1, done + 1
        if delay_s:
            time.sleep(delay_s)
    return cycle_totals(store.spark, results_path)


def _finish(store: StagingStore, log: CycleLog, cycle: Cycle) -> None:
    store.purge(sorted(set(cycle.batches) & set(store.batches())))
    log.write(cycle._replace(state=PURGED))


def cycle_totals(spark: SparkSession, results_path: str) -> DataFrame:
    """Totals of all cycles reported so far."""
    totals = read_if_present(spark, results_path, CYCLE_TOTALS)
    if totals is None:
        totals = spark.createDataFrame([], CYCLE_TOTALS)
    return totals.select("cycle", "sentiment", "sentiment_count", "total_ups", "total_downs", "total_num_comments")
