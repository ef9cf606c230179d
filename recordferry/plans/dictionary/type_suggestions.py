"""Suggest warehouse types for new columns based on the types of existing columns.

The model counts types in increasingly specific contexts, from all columns down to one column name and
stage type. Predictions are a weighted vote over those counts. Specific contexts get more weight and sparse
ones less, so an unseen column name falls back to its last word and its stage type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.skew import join_lookup
from recordferry.plans.dictionary.vocabulary import COLUMN, is_data_column, snapshot

FEATURES = ["column_name", "stage_type"]

# Feature names and vote weight for each context.
CONTEXTS = (
    ((), 0.01),
    (("stage_type",), 0.3),
    (("last_word",), 0.3),
    (("last_word", "stage_type"), 3.0),
    (("column_name",), 1.0),
    (("column_name", "stage_type"), 3.0),
)
# Number of observations at which a context reaches half its weight.
SMOOTHING_COUNT = 2


def typed_columns(dictionary: DataFrame, version: int) -> DataFrame:
    """Return a version's data columns with their ``stage_type`` and ``declared_type``."""
    df = snapshot(dictionary, version).filter(is_data_column(F.col("column_name")))
    return df.groupBy(COLUMN).agg(
        F.max("legacy_easy_data_type").alias("stage_type"),
        F.max(F.lower("sql_type")).alias("declared_type"),
    )


def added_columns(dictionary: DataFrame, version: int, since: int) -> DataFrame:
    """Return the typed columns present in ``version`` but not in version ``since``."""
    baseline_keys = snapshot(dictionary, since).select(COLUMN).distinct()
    return typed_columns(dictionary, version).join(baseline_keys, COLUMN, "left_anti")


def _contexts() -> Column:
    features = {name: F.col(name) for name in FEATURES}
    features["last_word"] = F.substring_index(F.upper("column_name"), "_", -1)

    def build_context(index: int, names: tuple[str, ...], weight: float) -> Column:
        key = F.to_json(
            F.struct(
                F.lit(index).alias("context"),
                *[features[name].alias(name) for name in names],
            )
        )
        return F.struct(key.alias("context"), F.lit(weight).alias("weight"))

    return F.inline(
        F.array(
            *[
                build_context(index, *definition)
                for index, definition in enumerate(CONTEXTS)
            ]
        )
    )


def train(columns: DataFrame) -> DataFrame:
    """Train the model: a table with one ``vote`` per ``context`` and ``label``. Save it to score without retraining."""
    labelled = columns.dropna(subset="declared_type").select(
        _contexts(), F.col("declared_type").alias("label")
    )
    counts = labelled.groupBy("context", "weight", "label").count()
    totals = counts.groupBy("context").agg(F.sum("count").alias("seen"))
    vote = F.col("weight") * F.col("count") / (F.col("seen") + SMOOTHING_COUNT)
    return counts.join(totals, "context").select(
        "context", "label", vote.cast("decimal(18,15)").alias("vote")
    )


def suggest(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_type`` and its vote share as ``confidence``, scoring each distinct feature combination once."""
    with_features = columns.withColumn("features", F.struct(*FEATURES))
    feature_contexts = (
        with_features.select("features", *FEATURES)
        .distinct()
        .select("features", _contexts())
    )
    votes = join_lookup(feature_contexts, model, ["context"], spread_by=["features"])
    label_scores = votes.groupBy("features", "label").agg(F.sum("vote").alias("votes"))
    predictions = label_scores.groupBy("features").agg(
        F.min_by("label", F.struct(-F.col("votes"), "label")).alias("suggested_type"),
        (F.max("votes").cast("double") / F.sum("votes").cast("double")).alias(
            "confidence"
        ),
    )
    return join_lookup(
        with_features, predictions, ["features"], "left", spread_by=COLUMN
    ).drop("features")
