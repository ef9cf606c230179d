import pytest

import corpus_pipeline
from recordferry import workspace
from recordferry.llm import bpe
from recordferry.llm.vocabulary import Vocabulary
from recordferry.operators.frames import create_local_dataframe
from recordferry.workspace import save
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text("item", 30)
FOOTER = "\n".join(generate_text(f"footer {n}", 8) for n in range(3))


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    texts = {n: generate_text(n, 80) for n in range(10, 60)}
    texts |= {
        1: None,
        2: "",
        3: "12 34",
        4: f"{generate_text(4, 50)}\n{FOOTER}",
        5: f"{generate_text(5, 50)}\n{FOOTER}",
        6: FOOTER,
    }
    texts |= {
        60: f"{texts[10]} ka",
        61: f"{generate_text(61, 50)} {BENCHMARK_TEXT}",
        62: generate_text(62, 200_000),
        None: generate_text("no id", 50),
    }
    rows = [
        (n, text, None if n == 11 else "xx", None, len(text or ""))
        for n, text in [*texts.items(), (12, texts[12])]
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "7 AS rejected", "8 AS coverage")

    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1, 2, 3}, {6}, {60}, {61}]
    ):
        docs, remaining_ids = (
            save(stage(spark, docs, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
    assert_conflicting_columns_preserved(docs.drop("text").collect())
    assert_rows(
        docs.selectExpr(
            "lang", "n_chars = length(text)", "rejected", "coverage"
        ).distinct(),
        [("xx", True, 7, 8)],
    )

    decoded_df = bpe.decode_documents(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder), Vocabulary.load()
    )
    texts[5] = generate_text(5, 50)
    assert_rows(
        decoded_df.select("doc_id", "decoded"), [(n, texts[n]) for n in remaining_ids]
    )


def test_downstream_stages_keep_null_and_empty_texts(spark, folder):
    docs = create_local_dataframe(
        spark,
        [(1, None, None, None, None), (2, "", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert_rows(stage(spark, docs, folder).select("doc_id"), [(1,), (2,)])


def test_handles_empty_corpus(spark, folder):
    create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_failed_run_with_map_column_resumes_and_cleans_up_intermediate_files(
    spark, folder, tmp_path, monkeypatch
):
    rows = [(n, generate_text(n, 80), "xx") for n in range(30)]
    docs = create_local_dataframe(
        spark, rows + rows[:1], "doc_id int, text string, lang string"
    ).selectExpr("*", "map(1, doc_id) AS tags")
    docs.write.parquet(f"{folder}/documents.parquet")
    output_path = f"{folder}/output"
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(workspace, "shared_folder", lambda _spark: f"{folder}/shared")

    def fail_stage(*_args):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped by the test"):
        corpus_pipeline.run(spark, folder, output_path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_stage) for name, _ in stages[:3]] + stages[3:],
    )
    assert_rows(
        corpus_pipeline.run(spark, folder, output_path).select("doc_id"), zip(range(30))
    )
    assert not list(tmp_path.glob("shared/step-*"))


def test_language_filter_drops_all_rows_without_label_column(spark, folder):
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, spark.sql("SELECT 1 AS doc_id, 'word' AS text"), folder
    )
    assert (filtered_df.columns, filtered_df.count()) == (["doc_id", "text"], 0)
