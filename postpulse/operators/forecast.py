"""How the upvotes of posts grow, learned from posts that were fetched more than once.

The model predicts the growth of ``ln(1 + ups)`` between two fetches from the
first one and the time between them, so a doubling counts alike for small and
large posts. The features are a SQL stage of the pipeline, so the saved model
needs nothing but Spark.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOURS = {"gap": "greatest(seconds_between, 0D) / 3600", "age": "greatest(coalesce(age_seconds, 0D), 0D) / 3600"}
_FEATURES = {
    "age_known": "CAST(age_seconds IS NOT NULL AS DOUBLE)",
    "log_gap": "gap", "log_age": "age", "log_ups": "ups", "log_comments": "ln(1 + greatest(coalesce(first_comments, 0), 0))",
    "gap_squared": "gap * gap", "age_squared": "age * age", "ups_squared": "ups * ups",
    "gap_by_age": "gap * age", "gap_by_ups": "gap * ups", "age_by_ups": "age * ups",
}
_FEATURE_SQL = (f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in _FEATURES.items())} FROM (SELECT *, ln(1 + first_ups) AS ups, "
                + ", ".join(f"ln(1 + {sql}) AS {name}" for name, sql in _HOURS.items()) + " FROM __THIS__)")


def first_and_last_fetches(archive: DataFrame) -> DataFrame:
    """Posts fetched at two times or more, with their first fetch and the upvotes at the last.

    Columns ``id, first_ups, first_comments, age_seconds`` (at the first fetch;
    null without a creation time), ``seconds_between, last_ups``. Posts whose
    upvotes are null or negative at either end are left out.
    """
    first = F.min_by(F.struct("ups", "num_comments", "created_utc"), "fetched_at")
    ends = archive.groupBy("id").agg(first.alias("first"), F.min("fetched_at").alias("from"), F.max("fetched_at").alias("to"),
                                     F.max_by("ups", "fetched_at").alias("last_ups"))
    seconds = lambda column: F.unix_micros(column) / F.lit(1e6)
    return (ends.where((F.col("to") > F.col("from")) & (F.col("first.ups") >= 0) & (F.col("last_ups") >= 0))
            .select("id", F.col("first.ups").alias("first_ups"), F.col("first.num_comments").alias("first_comments"),
                    F.nanvl(seconds("from") - F.col("first.created_utc"), F.lit(None).cast("double")).alias("age_seconds"),
                    (seconds("to") - seconds("from")).alias("seconds_between"), "last_ups"))


def fit_growth(fetches: DataFrame) -> PipelineModel:
    stages = [SQLTransformer(statement=_FEATURE_SQL), VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
              LinearRegression(labelCol="growth", regParam=1e-4)]
    return Pipeline(stages=stages).fit(fetches.withColumn("growth", F.log1p("last_ups") - F.log1p("first_ups")))


def forecast(model: PipelineModel, fetches: DataFrame) -> DataFrame:
    """Add ``forecast``, the upvotes expected ``seconds_between`` after the first fetch."""
    expected = F.expm1(F.log1p("first_ups") + F.least(F.col("prediction"), F.lit(20.0)))
    return model.transform(fetches).select(*fetches.columns, F.greatest(expected, F.lit(0.0)).alias("forecast"))
