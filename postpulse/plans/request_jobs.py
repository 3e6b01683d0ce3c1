"""Jobs over saved job requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import ranking
from postpulse.operators.requests import run_requests, validate_requests
from postpulse.plans.common import archive, current, lexicon
from postpulse.sources.tables import read_table


def validate_job_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved request can run, and the first reason it cannot."""
    return validate_requests(read_table(spark, data_dir, "job_requests"),
                             read_table(spark, data_dir, "communities"))


def run_saved_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per sentiment label for every valid saved request."""
    requests = read_table(spark, data_dir, "job_requests")
    validation = validate_requests(requests, read_table(spark, data_dir, "communities"))
    as_of = ranking.default_as_of(archive(spark, data_dir))
    return run_requests(requests, validation, current(spark, data_dir), lexicon(spark, data_dir), as_of)
