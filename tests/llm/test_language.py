import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordferry.llm import queries
from recordferry.llm.arrays import GOLDEN_RATIO_64
from recordferry.llm.language import (
    TrainingSettings,
    _sample_excerpts,
    identify_language,
    train_language_model,
)
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

# Synthetic languages with partially overlapping syllables.
LANGUAGES = {
    "aa": "ka lo mi ne su ta".split(),
    "bb": "ka lo mi pré dou gi".split(),
    "cc": "sch ung ne su ö tz".split(),
}
FAST_TRAINING_SETTINGS = TrainingSettings(steps_per_language=2000, hash_bits=16)


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(n, 40, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(300)
    ]
    return make_labelled_df(
        spark,
        [
            *rows,
            *[rows[0]] * 500,
            (None, "unlabelled"),
            ("aa", None),
            ("aa", ""),
            ("bb", "12"),
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, FAST_TRAINING_SETTINGS)


def held_out(model, n_words):
    cases = [
        (lang, generate_text(-n, n_words, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(1000, 1400)
    ]
    predictions = model.predict(pa.array([text for _, text in cases])).to_pylist()
    return [
        prediction | {"right": prediction["lang_pred"] == lang}
        for (lang, _), prediction in zip(cases, predictions)
    ]


def test_unseen_texts_are_classified_correctly_and_accepted(model):
    assert all(case["right"] and not case["rejected"] for case in held_out(model, 30))


def test_short_text_scores_are_calibrated(model):
    cases = held_out(model, 2)
    assert (
        abs(
            np.mean([case["score"] for case in cases])
            - np.mean([case["right"] for case in cases])
        )
        < 0.04
    )
    accepted_correct, rejected_correct = (
        [case["right"] for case in cases if case["rejected"] is flag]
        for flag in (False, True)
    )
    assert np.mean(accepted_correct) > np.mean(rejected_correct)


def test_handles_edge_case_texts_and_unknown_script(spark, model):
    mostly_cc = (
        generate_text(1, 2000, LANGUAGES["aa"])
        + " "
        + generate_text(2, 300_000, LANGUAGES["cc"]).upper()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (None, mostly_cc),
        (5, "совсем другой язык"),
        (2, ""),
    ]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "score", F.lit("x")
        ),
        model,
    ).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score, row.rejected) for row in result}
    assert len(result) == len(rows)
    assert by_id[1] == by_id[2] == by_id[3] == ("und", 0.0, True)
    assert by_id[None][::2] == ("cc", False)
    assert by_id[5][0] in LANGUAGES and by_id[5][2]
    assert_conflicting_columns_preserved(result)


def test_sample_is_bounded_and_independent_of_partitioning(examples):
    settings = TrainingSettings(rows_per_language=50, excerpt_chars=30)
    sample = _sample_excerpts(examples, settings)
    assert len(sample) == 150 and max(map(len, sample["text"].to_pylist())) == 30
    assert sample.equals(_sample_excerpts(examples.repartition(7), settings))


def test_scores_match_naive_subword_loop(model):
    texts = [
        generate_text(n, n_words, LANGUAGES["bb"] + LANGUAGES["aa"] * 3).title()
        + ", 12 Ö"
        for n, n_words in enumerate([1, 3000, 2, 1500, 9])
    ]
    model = replace(model, scale=0.3, length_power=0.1)
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        feature_indices = []
        for word in (
            f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())
        ):
            for subword in (
                word[start : start + size]
                for size in range(2, 6)
                for start in range(len(word) - size + 1)
            ):
                subword_hash = 0
                for byte in subword:
                    subword_hash = (subword_hash + byte) * int(GOLDEN_RATIO_64) % 2**64
                feature_indices.append(
                    (subword_hash >> 64 - FAST_TRAINING_SETTINGS.hash_bits) + 1
                )
        exp_logits = np.exp(
            model.table[feature_indices, :-2].mean(axis=0, dtype=float)
            @ model.weights
            * 0.3
            * len(feature_indices) ** 0.1
        )
        assert prediction["lang_pred"] == model.languages[exp_logits.argmax()]
        assert (
            prediction["score"]
            == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-6)
            and prediction["score"] < 0.999
        )


def test_ties_are_broken_by_language_sort_order(model):
    (prediction,) = (
        replace(model, weights=model.weights * 0)
        .predict(pa.array(["schung"]))
        .to_pylist()
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_sample_is_bounded_with_high_label_cardinality(spark):
    labelled_df = make_labelled_df(
        spark, [(f"l{n % 501}", generate_text(n, 6)) for n in range(2004)]
    )
    settings = TrainingSettings(total_rows=1200, steps_per_language=2, hash_bits=10)
    assert len(_sample_excerpts(labelled_df, settings)) == 1002
    assert len(train_language_model(labelled_df, settings).languages) == 501


def test_handles_empty_and_single_row_training_sets(spark, model):
    docs = documents(spark, [(1, "words")])
    for rows, expected in [
        ([], ("und", 0.0, True)),
        ([("aa", "a")], ("aa", 1.0, False)),
    ]:
        predictions_df = identify_language(
            docs,
            train_language_model(make_labelled_df(spark, rows), FAST_TRAINING_SETTINGS),
        )
        assert_rows(predictions_df.select("lang_pred", "score", "rejected"), [expected])
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = dict(read_sample_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, data_dir).collect()
    eval_rows = [
        row
        for row in rows
        if row.held_out and true_labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) > 0.97
    )
    assert np.mean([row.rejected for row in eval_rows]) < 0.03
