"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2016).

Subwords are byte n-grams of length 2 to 5 within a lower-cased word and its two boundary markers. They are
hashed into a fixed-size table, so model size is independent of the corpus. The model is trained with stochastic
gradient descent on a bounded sample, a fifth of which is held out for calibration:

- Logits are scaled by a power of the text length, fitted so that scores are calibrated probabilities.
- A text is rejected if its score or familiarity (the fraction of its subwords seen in training) is lower than
  for nearly all correctly classified snippets. The familiarity check catches languages unknown to the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    texts_to_bytes,
    text_slices,
)
from recordferry.llm.documents import valid_text, with_derived_columns
from recordferry.llm.words import LETTER, MARK, classify_bytes
from recordferry.operators.frames import create_local_dataframe

UNDETERMINED = "und"
SUBWORD_LENGTHS = range(2, 6)
BOUNDARY = ord(" ")
CHUNK_BYTES = 2**13
# Downsampling is random, so target twice this many rows even for a smaller quota to avoid dropping a language.
MIN_SAMPLE_SIZE = 16
CALIBRATION_STRIDE = 5
SNIPPETS_PER_ROW = 3
MIN_SNIPPET_CHARS = 8
# Caps on the calibrated thresholds: a text at or above both is not rejected, however easy the calibration set was.
SURE_SCORE, SURE_FAMILIARITY = 0.9, 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    Training uses at most ``rows_per_language`` excerpts of ``excerpt_chars`` characters per language, and at most
    ``total_rows`` overall, split equally between languages.
    ``false_rejections`` is the fraction of correctly classified snippets that each of the two checks may reject.
    """

    rows_per_language: int = 2000
    total_rows: int = 200_000
    excerpt_chars: int = 400
    steps_per_language: int = 8000
    learning_rate: float = 1.0
    dimensions: int = 16
    hash_bits: int = 18
    false_rejections: float = 0.005
    seed: int = 0


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to lower-cased, boundary-padded bytes, replacing all but letters and marks with boundaries."""
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    byte_classes = classify_bytes(data)
    has_letter = np.logical_or.reduceat(byte_classes == LETTER, offsets[:-1])
    return np.where(byte_classes <= MARK, data, BOUNDARY), offsets, has_letter


def _hash_subwords(data: np.ndarray, hash_bits: int) -> np.ndarray:
    """Return embedding table indices by subword length and start byte, with 0 where no such subword starts."""
    padded = np.concatenate([data, np.full(SUBWORD_LENGTHS[-1], BOUNDARY, np.uint8)])
    in_word = padded != BOUNDARY
    hashes = data * GOLDEN_RATIO_64
    subword_ids = np.empty((len(SUBWORD_LENGTHS), len(data)), np.int64)
    no_inner_boundary = True
    for row, length in zip(subword_ids, SUBWORD_LENGTHS):
        last_byte = slice(length - 1, length - 1 + len(data))
        hashes = (hashes + padded[last_byte]) * GOLDEN_RATIO_64
        is_subword = (
            no_inner_boundary
            if length > 2
            else in_word[: len(data)] | in_word[last_byte]
        )
        np.multiply((hashes >> 64 - hash_bits).view(np.int64) + 1, is_subword, out=row)
        no_inner_boundary = no_inner_boundary & in_word[last_byte]
    return subword_ids


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Each ``table`` row holds a subword's embedding, a seen-in-training flag and a count of 1."""

    languages: Sequence[str]
    table: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def _averages(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean of every table column except the last, and its subword count."""
        sums = np.zeros((len(offsets) - 1, self.table.shape[1]))
        hash_bits = len(self.table).bit_length() - 1
        for start in range(0, len(data), CHUNK_BYTES):
            ids = _hash_subwords(
                data[start : start + CHUNK_BYTES + SUBWORD_LENGTHS[-1]], hash_bits
            )[:, :CHUNK_BYTES]
            texts = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + ids.shape[1]),
            )
            byte_sums = self.table.take(ids, axis=0).sum(axis=0)
            sums[texts] += np.add.reduceat(
                byte_sums, np.maximum(offsets[texts] - start, 0), dtype=np.float64
            )
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]

    def _probabilities(self, averages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            averages[:, :-1]
            @ self.weights
            * (self.scale * lengths[:, None] ** self.length_power)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text. Texts must be non-null."""
        data, offsets, has_letter = _normalise_texts(texts)
        averages, lengths = self._averages(data, offsets)
        probabilities = self._probabilities(averages, lengths)
        labels = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(
            labels == UNDETERMINED, 0.0, probabilities.max(axis=1).round(9)
        )
        rejected = (
            (labels == UNDETERMINED)
            | (scores < self.min_score)
            | (averages[:, -1] < self.min_familiarity)
        )
        columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    def calibrated(
        self, texts: pa.Array, labels: np.ndarray, false_rejection_rate: float
    ) -> LanguageModel:
        """Return a copy of the model with logit scaling and rejection thresholds fitted to these examples."""
        averages, lengths = self._averages(*_normalise_texts(texts)[:2])

        def log_loss(model: LanguageModel) -> float:
            # The epsilon keeps a few mislabelled examples from flattening all scores.
            return -np.log(
                model._probabilities(averages, lengths)[np.arange(len(labels)), labels]
                + 1e-3
            ).mean()

        grid = product(2 ** np.arange(-5, 2.5, 0.5), (0, 0.25, 0.5, 0.75))
        model = min(
            (replace(self, scale=scale, length_power=power) for scale, power in grid),
            key=log_loss,
        )
        probabilities = model._probabilities(averages, lengths)
        is_correct = (probabilities.argmax(axis=1) == labels) & (lengths > 0)
        if not is_correct.any():
            return model
        min_score = min(
            np.quantile(probabilities.max(axis=1)[is_correct], false_rejection_rate),
            SURE_SCORE,
        )
        min_familiarity = min(
            np.quantile(averages[is_correct, -1], false_rejection_rate),
            SURE_FAMILIARITY,
        )
        return replace(
            model, min_score=float(min_score), min_familiarity=float(min_familiarity)
        )


def _sample_snippets(
    texts: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample random substrings, from a few characters to the full text, so the model also learns short texts."""
    snippets = []
    for text in np.repeat(texts, SNIPPETS_PER_ROW):
        min_length = min(MIN_SNIPPET_CHARS, len(text))
        length = round(min_length * (len(text) / min_length) ** rng.random())
        start = rng.integers(len(text) - length + 1)
        snippets.append(text[start : start + length])
    return pa.array(snippets, pa.string()), np.repeat(labels, SNIPPETS_PER_ROW)


def _train_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    languages: list[str],
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train on one example per step, sampling languages uniformly and decaying the learning rate linearly to zero."""
    data, offsets, _ = _normalise_texts(texts)
    embeddings = np.zeros((2**settings.hash_bits + 1, settings.dimensions), np.float32)
    seen = np.zeros(len(embeddings), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, len(languages))
    ).astype(np.float32)

    step_labels = rng.integers(
        len(languages), size=settings.steps_per_language * len(languages)
    )
    counts = np.bincount(labels)
    examples = np.argsort(labels, kind="stable")[
        lengths_to_offsets(counts)[step_labels] + rng.integers(counts[step_labels])
    ]
    for example, lr in zip(
        examples,
        np.linspace(settings.learning_rate, 0, len(examples), dtype=np.float32),
    ):
        subword_ids = _hash_subwords(
            data[offsets[example] : offsets[example + 1]], settings.hash_bits
        )
        subword_ids, subword_counts = np.unique(
            subword_ids[subword_ids > 0], return_counts=True
        )
        frequencies = (subword_counts / max(subword_counts.sum(), 1)).astype(np.float32)
        hidden = frequencies @ embeddings[subword_ids]
        error = _softmax(hidden @ weights)
        error[labels[example]] -= 1
        embeddings[subword_ids] -= np.outer(frequencies, lr * weights @ error)
        weights -= np.outer(hidden, lr * error)
        seen[subword_ids] = 1
    # Project embeddings onto the column space of the weights, which needs fewer dimensions when languages are few.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(
        languages,
        np.column_stack([embeddings @ basis, seen, np.arange(len(seen)) > 0]),
        weights,
    )


def _sample_excerpts(labelled_df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Return the distinct excerpts with the smallest hashes per language, downsampling before the shuffle."""
    valid_df = labelled_df.filter("lang IS NOT NULL AND text != ''").select(
        F.col("lang").cast("string"), "text"
    )
    hashed_df = valid_df.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(settings.seed), "text"), F.lit(2**52))
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(settings.total_rows + 1)
        .collect()
    )
    if not (
        quota := min(
            settings.rows_per_language, settings.total_rows // max(len(counts), 1)
        )
    ):
        raise ValueError(
            f"A sample of {settings.total_rows} rows cannot hold one of every label; raise total_rows"
        )
    cutoffs = [
        (lang, 2.0**53 * max(quota, MIN_SAMPLE_SIZE) / count) for lang, count in counts
    ]
    joined_df = hashed_df.join(
        F.broadcast(
            create_local_dataframe(
                valid_df.sparkSession, cutoffs, "lang string, cutoff double"
            )
        ),
        "lang",
    )
    start = F.col("draw") % F.greatest(
        F.length("text") - settings.excerpt_chars + 1, F.lit(1)
    )
    excerpt = F.substring(
        valid_text(), start.cast("int") + 1, settings.excerpt_chars
    ).alias("text")
    excerpts_df = (
        joined_df.filter("draw < cutoff").select("lang", "draw", excerpt).distinct()
    )
    ranked_df = excerpts_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    sample = ranked_df.filter(F.col("rank") <= quota).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def train_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. The result is independent of row order and partitioning.

    Rows with a null or empty text or a null label are skipped, and duplicate rows count once. If there are no
    valid rows, the model predicts undetermined for every text. If every language has fewer than five rows,
    calibration is skipped and the model rejects only texts without a letter.
    """
    sample = _sample_excerpts(labelled_df, settings)
    if not len(sample):
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((2**settings.hash_bits + 1, 3), np.float32),
            np.zeros((1, 1)),
        )
    rng = np.random.default_rng(settings.seed)
    texts = sample["text"].to_numpy()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    holdout = sample["rank"].to_numpy() % CALIBRATION_STRIDE == 0
    model = _train_sgd(
        *_sample_snippets(texts[~holdout], labels[~holdout], rng),
        languages.tolist(),
        settings,
        rng,
    )
    if not holdout.any():
        return model
    return model.calibrated(
        *_sample_snippets(texts[holdout], labels[holdout], rng),
        settings.false_rejections,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and whether the prediction is ``rejected``.

    Only ``text`` is read, and it is never truncated. A null text or one without a letter gets ``und`` with
    score 0 and is rejected. Ties go to the language that sorts first, and duplicate rows get the same result.
    Empty input gives empty output, and other columns are preserved as described in ``documents``.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[rows]) for rows in text_slices(texts)]
        )

    fields = ("lang_pred", "score", "rejected")
    return with_derived_columns(
        docs,
        predict(valid_text()),
        lambda result: {name: result[name] for name in fields},
    )
