"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exprs import integral_mean
from emporium.functions.text import words_used

TEXTS = ("review_comment_title", "review_comment_message")


def review_comment_words(stg_reviews: DataFrame) -> DataFrame:
    """Every word of titles and messages, with the reviews that use it and their mean score.

    A word is a run of letters; case, accents and repeating it within a review don't matter.
    Identical repeated rows are one review. Texts are cut into words before the first shuffle,
    which compares them by SHA-256 digests.
    """
    others = [c for c in stg_reviews.columns if c not in TEXTS]
    digests = [F.sha2(c, 256).alias(f"{c}_digest") for c in TEXTS]
    used = (
        stg_reviews.where(F.coalesce(*TEXTS).isNotNull())
        .select(*others, *digests, words_used(*TEXTS).alias("words"))
        .groupBy(*others, *[f"{c}_digest" for c in TEXTS])
        .agg(F.first("words").alias("words"))
    )
    return used.select("review_score", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        integral_mean("review_score").alias("avg_score"),
    )
