"""Record type inference from field names, used to route records whose type is missing.

Each file has its own Bernoulli naive Bayes classifier. All are trained by one aggregation and applied
by one join, because the model is just a table of weights.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.occurrences import field_names
from recordferry.operators.skew import join_lookup
from recordferry.plans.records.feed import RECORD_ID_COLUMNS
from recordferry.sources.datasets import Dataset
from recordferry.workspace import save

log = logging.getLogger(__name__)

# Probability that a record contains a field never seen with its type during training.
UNEXPECTED_FIELD_PROBABILITY = 1e-3


def build_examples(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return records of multi-layout files with their field ``names`` and ``known_tag`` (null if it has no layout)."""
    file_tags = (
        layouts.groupBy("file_source")
        .agg(F.collect_set("tag").alias("tags"))
        .filter(F.size("tags") > 1)
    )
    return join_lookup(
        records, file_tags, ["file_source"], spread_by=["change_id"]
    ).select(
        "change_id",
        *RECORD_ID_COLUMNS,
        "modify_ts",
        F.when(F.array_contains("tags", F.col("tag")), F.col("tag")).alias("known_tag"),
        field_names(F.col("field_pairs")).alias("names"),
    )


def _extract_features(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per field name, plus an empty ``feature`` for the bias term."""
    field_features = F.transform("names", lambda name: F.concat(F.lit("field:"), name))
    return examples.withColumn(
        "feature", F.explode(F.array_append(field_features, ""))
    ).drop("names")


def train(examples: DataFrame) -> DataFrame:
    """Compute a ``weight`` per file, feature and tag from labelled examples. The empty feature holds the tag's bias."""
    label_key = ["file_source", "known_tag"]
    is_field = F.col("feature") != ""
    counts = save(_extract_features(examples).groupBy(*label_key, "feature").count())
    class_sizes = counts.filter(~is_field).select(
        *label_key, F.col("count").alias("records")
    )
    prob = F.col("count") / (F.col("records") + 1)
    present_weight = F.when(
        is_field, F.log(prob / (1 - prob) / UNEXPECTED_FIELD_PROBABILITY)
    ).otherwise(F.log("records"))
    absent_weight = F.when(is_field, F.log(1 - prob)).otherwise(0.0)
    terms = F.array(
        F.struct("feature", present_weight.alias("weight")),
        F.struct(F.lit("").alias("feature"), absent_weight.alias("weight")),
    )
    weighted = join_lookup(
        counts, class_sizes, label_key, spread_by=["feature"]
    ).select(*label_key, F.inline(terms))
    # Integer sums are order-independent, so predictions don't depend on partitioning.
    weight = F.sum((F.col("weight") * 1e6).cast("bigint")).alias("weight")
    return weighted.groupBy(
        "file_source", "feature", F.col("known_tag").alias("tag")
    ).agg(weight)


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the highest-scoring ``predicted_tag`` for each record, or null if its file had no training data."""
    record_key = ["change_id", *RECORD_ID_COLUMNS, "known_tag"]
    weights = join_lookup(
        _extract_features(examples),
        model,
        ["file_source", "feature"],
        "left",
        spread_by=["change_id"],
    )
    scores = weights.groupBy(*record_key, "tag").agg(F.sum("weight").alias("score"))
    predicted_tag = F.max(F.struct("score", "tag"))["tag"].alias("predicted_tag")
    return scores.groupBy(record_key).agg(predicted_tag).drop("change_id")


def infer_tags(
    records: DataFrame, layouts: DataFrame, learn_before: datetime, target: Dataset
) -> DataFrame:
    """Train on labelled records last modified before the cutoff, write predictions for the rest and log accuracy."""
    examples = save(build_examples(records, layouts))
    cutoff = F.lit(learn_before.isoformat()).cast("timestamp_ntz")
    is_training = F.col("known_tag").isNotNull() & (F.col("modify_ts") < cutoff)
    predictions = target.replace(
        predict(examples.filter(~is_training), train(examples.filter(is_training)))
    )
    is_correct = F.col("known_tag") == F.col("predicted_tag")
    num_correct, num_evaluated = predictions.agg(
        F.count_if(is_correct), F.count(is_correct)
    ).first()
    log.info(
        "Predicted the type of %d of %d held-out labelled records correctly",
        num_correct,
        num_evaluated,
    )
    return predictions
