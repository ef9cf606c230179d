"""Track schema evolution across consecutive dictionary versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.dedupe import greatest_per_key, window_over
from recordferry.operators.frames import create_local_dataframe
from recordferry.plans.dictionary.vocabulary import COLUMN

DEFINITION_COLUMNS = ("sql_type", "column_length", "decimal_places", "translation_rule")


def _adjacent_versions(dictionary: DataFrame) -> DataFrame:
    """Return each version with its previous and next version. Collects one row per release, whatever its size."""
    versions = sorted(
        row[0] for row in dictionary.select("version_number").distinct().collect()
    )
    rows = zip(versions, [None, *versions], [*versions[1:], None])
    return create_local_dataframe(
        dictionary.sparkSession,
        rows,
        "version_number int, previous_version int, next_version int",
    )


def _timelines(dictionary: DataFrame) -> DataFrame:
    """Return each column's ``definition`` per version and in the versions ``before`` and ``after`` (null if absent)."""
    normalized = dictionary.withColumn("sql_type", F.lower("sql_type"))
    definitions = greatest_per_key(
        normalized, [*COLUMN, "version_number"], DEFINITION_COLUMNS
    ).select(
        *COLUMN, "version_number", F.struct(*DEFINITION_COLUMNS).alias("definition")
    )
    version_window = window_over(COLUMN).orderBy("version_number")

    def get_adjacent_definition(offset: int, version_column: str) -> Column:
        is_adjacent = F.lead("version_number", offset).over(version_window) == F.col(
            version_column
        )
        return F.when(is_adjacent, F.lead("definition", offset).over(version_window))

    return definitions.join(
        F.broadcast(_adjacent_versions(dictionary)), "version_number"
    ).withColumns(
        {
            "before": get_adjacent_definition(-1, "previous_version"),
            "after": get_adjacent_definition(1, "next_version"),
        }
    )


def version_differences(dictionary: DataFrame) -> DataFrame:
    """Return the columns that were added, removed or changed between consecutive versions."""
    definition = F.col("definition")
    before = F.col("before")

    def build_change(
        from_version: str, to_version: str, old: Column, new: Column
    ) -> Column:
        versions = F.col(from_version).alias("from_version"), F.col(to_version).alias(
            "to_version"
        )
        return F.struct(*versions, old.alias("old"), new.alias("new"))

    added_or_changed = F.when(
        ~before.eqNullSafe(definition),
        build_change("previous_version", "version_number", before, definition),
    )
    removed = F.when(
        F.col("after").isNull(),
        build_change("version_number", "next_version", definition, F.col("after")),
    )
    changes = _timelines(dictionary).select(
        *COLUMN, F.inline(F.array(added_or_changed, removed))
    )
    old, new = F.col("old"), F.col("new")
    changed_attributes = F.concat_ws(
        ",",
        *[
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in DEFINITION_COLUMNS
        ],
    )
    return changes.dropna(subset=["from_version", "to_version"]).select(
        "from_version",
        "to_version",
        *COLUMN,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old["sql_type"].alias("old_type"),
        new["sql_type"].alias("new_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_attributes).alias(
            "changed_attributes"
        ),
    )


def column_lifetimes(dictionary: DataFrame) -> DataFrame:
    """Return the contiguous version ranges over which each column's definition was unchanged."""
    definition = F.col("definition")
    flagged = _timelines(dictionary).withColumns(
        {
            "opens": ~F.col("before").eqNullSafe(definition),
            "closes": ~F.col("after").eqNullSafe(definition),
        }
    )
    range_start = F.max(F.when(F.col("opens"), F.col("version_number"))).over(
        window_over(COLUMN).orderBy("version_number")
    )
    range_ends = flagged.withColumn("first_version", range_start).filter("closes")
    return range_ends.select(
        *COLUMN,
        "first_version",
        F.col("version_number").alias("last_version"),
        "definition.*",
        F.col("next_version").isNull().alias("is_open"),
    )
