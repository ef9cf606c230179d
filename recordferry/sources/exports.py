"""Export sorted Parquet files and text documents for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from recordferry.operators.frames import get_parallelism
from recordferry.operators.ordering import number_rows
from recordferry.sources.datasets import Dataset, Folder

SECTIONS_PER_BLOCK = 256


def export_in_order(
    rows: DataFrame, order_by: Sequence[str], target: Dataset
) -> DataFrame:
    """Write rows with a ``position`` column, globally sorted when the files are read in name order.

    Each task writes one key range, which gives a total order without moving all rows to a single task.
    """
    numbered_df = number_rows(rows, order_by).select("position", *rows.columns)
    return target.replace(numbered_df.sortWithinPartitions("position"))


def _write_text(writer: DataFrameWriter, target: Folder) -> str:
    folder = target.new_subfolder()
    writer.option("maxRecordsPerFile", 0).text(f"{target.path}/{folder}")
    target.make_current([folder])
    return f"{target.path}/{folder}"


def export_text_in_order(
    sections: DataFrame, order_by: Sequence[str], target: Folder
) -> str:
    """Write the sections' ``text`` to part files that form one document in name order, and return their folder."""
    return _write_text(sections.orderBy(*order_by).select("text").write, target)


def export_documents(sections: DataFrame, name_column: str, target: Folder) -> str:
    """Write one text file per value of ``name_column`` and return the output folder.

    Each file contains its sections' ``text`` in ``position`` order. Blocks of consecutive sections are sorted
    and concatenated in parallel. The task that writes a file only sorts its blocks and can spill them to disk,
    so a whole document never has to fit in memory.
    """
    block = F.floor(F.col("position") / SECTIONS_PER_BLOCK).alias("block")
    sorted_texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    blocks = sections.groupBy(name_column, block).agg(
        F.array_join(sorted_texts, "\n", "").alias("text")
    )
    sorted_df = blocks.repartition(
        get_parallelism(target.spark), name_column
    ).sortWithinPartitions(name_column, "block")
    return _write_text(
        sorted_df.select(name_column, "text").write.partitionBy(name_column), target
    )
