"""Tests for exporting text documents that span multiple blocks of sections."""

from pathlib import Path

from recordferry.operators.frames import create_local_dataframe
from recordferry.sources.datasets import Folder
from recordferry.sources.exports import SECTIONS_PER_BLOCK, export_documents


def test_exports_long_document_as_single_file_ordered_by_position(
    spark, large_inputs, tmp_path
):
    documents = {
        "long": [f"section {n}\nend" for n in range(11 * SECTIONS_PER_BLOCK + 1)],
        "short": ["", None, "last"],
    }
    rows = [
        (name, *section)
        for name, sections in documents.items()
        for section in enumerate(sections)
    ]
    sections_df = create_local_dataframe(
        spark, reversed(rows), "name string, position int, text string"
    ).repartition(3)
    output_dir = Path(export_documents(sections_df, "name", Folder(spark, tmp_path)))
    for name, expected in documents.items():
        (part_file,) = (output_dir / f"name={name}").glob("part-*")
        assert part_file.read_text() == "".join(f"{text or ''}\n" for text in expected)
