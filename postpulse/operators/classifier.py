"""A learned title sentiment classifier trained on human ratings.

Features are computed by a ``SQLTransformer`` stage holding the lexicon
scorer and the tokenizer as SQL, so the saved pipeline needs nothing but
Spark to score new titles: the lexicon compound score and the counts of
positive and negative lexicon words. A small random forest learns the three
labels from them; hashed title tokens were tried and overfit the few
hundred rated posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon, compound_sql, tokens_sql

# Tie order for the majority label of a post's ratings.
LABEL_PRIORITY = ("neutral", "bad", "good")
FOREST_SEED = 7


def majority_labels(ratings: DataFrame) -> DataFrame:
    """Most frequent rating label per post; ties go to neutral, then bad, then good."""
    counts = ratings.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("n"))
    prio = F.array_position(F.array(*[F.lit(x) for x in LABEL_PRIORITY]), F.col("label"))
    w = Window.partitionBy("post_id").orderBy(F.col("n").desc(), prio.asc(), F.col("label").asc())
    return (counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("post_id", F.col("label").alias("majority")))


def feature_sql(lexicon: Lexicon) -> str:
    """Each title is tokenized once for the word counts, and each token looked up once."""
    title = "coalesce(title, '')"
    valence = f"coalesce(({lexicon.lookup_sql('t')}).v, 0D)"
    return (f"SELECT *, CAST(size(filter(valences, v -> v > 0D)) AS DOUBLE) AS n_pos, "
            f"CAST(size(filter(valences, v -> v < 0D)) AS DOUBLE) AS n_neg "
            f"FROM (SELECT *, transform(tokens, t -> {valence}) AS valences "
            f"FROM (SELECT *, transform({tokens_sql(title)}, t -> lower(t)) AS tokens, "
            f"coalesce({compound_sql(title, lexicon)}, 0D) AS compound FROM __THIS__))")


def build_pipeline(lexicon: Lexicon) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=feature_sql(lexicon)),
        VectorAssembler(inputCols=["compound", "n_pos", "n_neg"], outputCol="features"),
        StringIndexer(inputCol="majority", outputCol="label", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        RandomForestClassifier(numTrees=50, maxDepth=4, seed=FOREST_SEED),
    ])


def train(training: DataFrame, lexicon: Lexicon) -> PipelineModel:
    """Fit on rows with ``title`` and ``majority``."""
    return build_pipeline(lexicon).fit(training)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted`` (good, neutral or bad) to rows with a ``title``."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = model.transform(posts.withColumn("majority", F.lit(None).cast("string"))
                             if "majority" not in posts.columns else posts)
    return to_label.transform(scored)
