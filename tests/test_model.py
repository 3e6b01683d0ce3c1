"""The learned classifier: fit on training posts only, held-out quality, saved model reuse."""

import os

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon
from postpulse.operators.classifier import feature_sql
from postpulse.plans import model_jobs as ML
from postpulse.sources.tables import read_table
from tests.conftest import sf_dir


def test_held_out_quality_and_saved_model(spark, scratch):
    d = sf_dir("sf0.1")
    path = os.path.join(scratch, "model")
    out = ML.train_title_sentiment_classifier_job(spark, d, model_path=path)
    rows = out.collect()
    assert len(rows) >= 100
    assert all(r["post_id"][-1].isdigit() for r in rows)
    assert {r["predicted"] for r in rows} <= {"good", "neutral", "bad"}
    assert sum(r["majority"] == r["predicted"] for r in rows) >= len(rows) / 2
    scored = ML.predict_title_sentiment_job(spark, d, model_path=path)
    assert scored.count() == scored.select("id").distinct().count()
    assert scored.where(F.col("predicted").isNull()).count() == 0


def test_training_excludes_held_out_posts(spark):
    rated = ML.rated_posts(spark, sf_dir("sf0.01"))
    training = rated.where(~ML.is_held_out(F.col("post_id")))
    assert training.where(F.col("post_id").rlike("[0-9]$")).count() == 0


def test_features_count_words_with_an_apostrophe(spark):
    lexicon = Lexicon.from_dict({"rock'n'roll": 2.0, "awful": -1.5})
    titles = spark.createDataFrame([("Rock'n'roll, awful awful",), (None,)], "title string")
    rows = SQLTransformer(statement=feature_sql(lexicon)).transform(titles).select("n_pos", "n_neg").collect()
    assert sorted(map(tuple, rows)) == [(0.0, 0.0), (1.0, 2.0)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_vote_forecasts_beat_standing_still(spark, scratch, folder):
    from pyspark.ml import PipelineModel
    from postpulse.operators.forecast import first_and_last_fetches, forecast
    got = ML.forecast_post_votes_job(spark, sf_dir(folder), f"{scratch}/{folder}").cache()
    archive = read_table(spark, sf_dir(folder), "post_archive")
    ends = (archive.groupBy("id").agg(F.min_by("ups", "fetched_at").alias("a"), F.max_by("ups", "fetched_at").alias("b"),
                                      F.count_distinct("fetched_at").alias("n")).where("n > 1 AND a >= 0 AND b >= 0 AND id RLIKE '[0-9]$'"))
    assert sorted(map(tuple, got.select("id", "first_ups", "last_ups").collect())) == sorted(map(tuple, ends.select("id", "a", "b").collect()))
    assert got.where("forecast IS NULL OR isnan(forecast) OR forecast < 0").count() == 0
    error = lambda column: F.avg(F.abs(F.log1p(column) - F.log1p("last_ups")))
    learned, still = got.agg(error("forecast"), error("first_ups")).first()
    assert got.count() < 100 or learned <= 0.8 * still
    again = forecast(PipelineModel.load(f"{scratch}/{folder}"), first_and_last_fetches(archive)).where("id RLIKE '[0-9]$'")
    assert sorted(r["forecast"] for r in again.collect()) == pytest.approx(sorted(r["forecast"] for r in got.collect()))


def test_vote_forecast_without_posts_to_learn_from(spark):
    from postpulse import schemas
    from postpulse.operators.forecast import first_and_last_fetches
    assert first_and_last_fetches(spark.createDataFrame([], schemas.POST_ARCHIVE)).count() == 0
