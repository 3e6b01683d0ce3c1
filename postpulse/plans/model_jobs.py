"""Jobs that train and apply learned models: title sentiment, and the growth of votes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.classifier import majority_labels, predict, train
from postpulse.operators.forecast import first_and_last_fetches, fit_growth, forecast
from postpulse.plans.common import archive, current, lexicon
from postpulse.session import work_dir
from postpulse.sources.tables import read_if_present, read_table


REGISTRY = T.StructType([
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
])


def models_root(spark: SparkSession, name: str = "title_sentiment") -> str:
    return f"{work_dir(spark)}/models/{name}"


def save_model(spark: SparkSession, model: PipelineModel, root: str, model_path: str | None = None) -> None:
    """Save to ``model_path``, or to a new folder that is recorded as the latest model under ``root``."""
    path = model_path or f"{root}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    if not model_path:
        register_model(spark, root, path)


def register_model(spark: SparkSession, root: str, path: str) -> None:
    """Append a trained model's folder to the registry; earlier models stay."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(now, path)], REGISTRY).write.mode("append").parquet(f"{root}/registry")


def latest_model(spark: SparkSession, root: str) -> str | None:
    reg = read_if_present(spark, f"{root}/registry", REGISTRY)
    if reg is None:
        return None
    row = reg.orderBy(F.col("trained_at").desc()).select("path").first()
    return row["path"] if row else None


def rated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated current posts with a title: ``post_id, title, majority``."""
    labels = majority_labels(read_table(spark, data_dir, "title_ratings"))
    posts = current(spark, data_dir).where(F.col("title").isNotNull()).select(
        F.col("id").alias("post_id"), "title")
    return labels.join(posts, "post_id")


def is_held_out(post_id) -> F.Column:
    """Held-out posts: those whose id ends in a digit."""
    return post_id.rlike("[0-9]$")


def train_title_sentiment_classifier_job(spark: SparkSession, data_dir: str,
                                         model_path: str | None = None) -> DataFrame:
    """Fit on posts whose id does not end in a digit, save the model, report held-out predictions.

    The model goes to ``model_path``, or to a new folder under the work
    folder that is then recorded as the latest model; nothing is overwritten.
    """
    rated = rated_posts(spark, data_dir)
    training = rated.where(~is_held_out(F.col("post_id")))
    held_out = rated.where(is_held_out(F.col("post_id")))
    model = train(training, lexicon(spark, data_dir))
    save_model(spark, model, models_root(spark), model_path)
    return predict(model, held_out).select("post_id", "majority", "predicted")


def predict_title_sentiment_job(spark: SparkSession, data_dir: str,
                                model_path: str | None = None) -> DataFrame:
    """Predicted label of every current post's title from the saved classifier.

    Uses ``model_path``, else the latest registered model; one is trained
    first when there is none.
    """
    path = model_path or latest_model(spark, models_root(spark))
    if path is None:
        train_title_sentiment_classifier_job(spark, data_dir)
        path = latest_model(spark, models_root(spark))
    model = PipelineModel.load(path)
    posts = current(spark, data_dir).select(F.col("id"), "subreddit", "title")
    return predict(model, posts).select("id", "subreddit", "predicted")


def forecast_post_votes_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Upvotes that held-out posts are expected to have at their last fetch, forecast from their first one.

    Learned from the posts whose id does not end in a digit. The model goes to
    ``model_path``, or to a new folder that is recorded as the latest one.
    Without posts to learn from, votes are expected to stay as they are.
    """
    fetches = first_and_last_fetches(archive(spark, data_dir))
    training, held_out = fetches.where(~is_held_out(F.col("id"))), fetches.where(is_held_out(F.col("id")))
    if training.isEmpty():
        expected = held_out.withColumn("forecast", F.col("first_ups").cast("double"))
    else:
        model = fit_growth(training)
        save_model(spark, model, models_root(spark, "vote_growth"), model_path)
        expected = forecast(model, held_out)
    return expected.select("id", "first_ups", "last_ups", "forecast")
