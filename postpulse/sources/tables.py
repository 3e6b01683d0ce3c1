"""Batch readers for the forum tables, each with its declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Only the columns a query later selects are read: Parquet column pruning
    and filter pushdown apply to the declared schema as to an inferred one.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """A folder table, or None where its folder does not exist yet.

    Any other failure to read is raised: taking it for an empty table would
    make a writer start over and replace what is there.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet",
               subreddits: list[str] | None = None) -> DataFrame:
    """Read archived posts (Parquet or JSON lines) with the declared archive schema.

    ``subreddits`` keeps only those communities; on Parquet the filter is
    pushed into the scan.
    """
    reader = spark.read.schema(schemas.POST_ARCHIVE)
    posts = reader.json(path) if fmt == "json" else reader.parquet(path)
    if subreddits is not None:
        posts = posts.where(posts["subreddit"].isin(list(subreddits)))
    return posts
