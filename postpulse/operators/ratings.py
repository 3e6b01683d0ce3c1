"""Agreement of human raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order in which labels win a tie; any other label comes after them.
TIE_ORDER = ("neutral", "bad", "good")


def agreement_per_rater(ratings: DataFrame) -> DataFrame:
    """``rater, ratings, agreeing, agreement``: how often a rater's label is the post's majority label.

    Ratings are counted per post, label and rater first, so a post or rater
    with very many of them is reduced before it is shuffled.
    """
    given = ratings.groupBy("post_id", "label", "rater").agg(F.count(F.lit(1)).alias("n"))
    place = F.array_position(F.array(*map(F.lit, TIE_ORDER)), F.col("label"))
    order = F.struct(-F.col("n"), F.when(place > 0, place).otherwise(len(TIE_ORDER) + 1), "label")
    majority = (given.groupBy("post_id", "label").agg(F.sum("n").alias("n"))
                .groupBy("post_id").agg(F.min_by("label", order).alias("majority")))
    agrees = F.when(F.col("label") == F.col("majority"), F.col("n")).otherwise(0)
    return (given.join(majority, "post_id").groupBy("rater")
            .agg(F.sum("n").alias("ratings"), F.sum(agrees).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("ratings")))
