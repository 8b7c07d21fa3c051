"""Occupation classifier trained on the titles of labelled jobs.

Each title feature votes for its most frequent occupation, weighted by the square of its smoothed
precision. A word like "senior", which occurs across all occupations, gets very little weight.
The model has one row per feature, so training is two aggregations and prediction is one join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.text import is_filled, pieces, stem_text, token_text
from marketlens.operators.joins import skew_join
from marketlens.sources.workspace import materialize


def _extract_features(titles: DataFrame) -> DataFrame:
    """Return one row per title and distinct ``feature`` (a stemmed unigram or bigram).

    Titles and features are represented as 64-bit hashes, which shuffle much faster than strings.
    """
    stemmed = titles.withColumn("stems", pieces(stem_text(token_text("title"))))
    next_stems = F.slice("stems", 2, array_size("stems"))
    bigrams = zip_with(
        "stems", next_stems, lambda left, right: concat(left, lit(" "), right)
    )
    ngrams = stemmed.withColumn("text", explode(array_union("stems", bigrams)))
    return ngrams.filter(is_filled("text")).select(
        "title_key", xxhash64("text").alias("feature")
    )


def _best_label(score_col: str) -> Column:
    """Return an aggregate that selects the top-scoring label, breaking ties by greatest label."""
    return F.max(struct(score_col, "label"))["label"]


def propose_occupations(snapshots: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict an occupation for every job and title, using only the title.

    Trains on snapshots that have exactly one occupation and are not held out. Titles with no
    known features fall back to the most frequent occupation.
    """
    single_occupation = when(array_size("occupations") == 1, get("occupations", 0))
    label = when(is_filled(single_occupation) & ~is_held_out, single_occupation).alias(
        "label"
    )
    titled_snapshots = snapshots.filter(col("title").isNotNull())
    jobs = materialize(
        titled_snapshots.select("job_id", "title", label).distinct(), "titled-jobs"
    )
    jobs = jobs.withColumn("title_key", xxhash64("title"))
    features = materialize(
        _extract_features(jobs.select("title_key", "title").distinct()), "features"
    )

    examples = (
        jobs.dropna().groupBy("title_key", "label").agg(count("*").alias("examples"))
    )
    feature_weights = (
        examples.join(features, "title_key")
        .groupBy("feature", "label")
        .agg(F.sum("examples").alias("examples"))
        .groupBy("feature")
        .agg(
            _best_label("examples").alias("label"),
            F.pow(F.max("examples") / (F.sum("examples") + 2), 2).alias("weight"),
        )
    )
    # Sum the weights as decimals so that predictions are deterministic regardless of row order.
    predictions = (
        skew_join(features, feature_weights, ["feature"])
        .groupBy("title_key", "label")
        .agg(F.sum(col("weight").cast("decimal(8,7)")).alias("score"))
        .groupBy("title_key")
        .agg(_best_label("score").alias("label"))
    )
    label_counts = examples.groupBy("label").agg(F.sum("examples").alias("examples"))
    fallback_label = label_counts.select(_best_label("examples")).scalar()
    job_titles = jobs.drop("label").distinct()
    return skew_join(
        job_titles, predictions, ["title_key"], "left", keys_from=jobs
    ).select(
        "job_id",
        "title",
        coalesce("label", fallback_label).alias("predicted_occupation"),
    )
