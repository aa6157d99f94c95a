"""Language identification by multinomial logistic regression on TF-IDF weighted, hashed character n-grams.

The model is trained with follow-the-regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., 2013), which
produces sparse weights. Each task trains on its own shard of the examples, and the updates are averaged after each
epoch (McDonald, Hall and Mann, 2010). The probabilities are then calibrated by temperature scaling on held-out
examples (Guo et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from nearkin.kernels.dense import to_lists, to_matrix
from nearkin.llm.frames import with_struct_fields
from nearkin.llm.workers import WorkerLocal, map_texts, batch_texts
from nearkin.operators.ranking import top_per_group
from nearkin.sources.workspace import materialize_as_table

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS
# Large odd hash multipliers: one combines an n-gram's characters, the other spreads the hash over the feature buckets.
CHAIN = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
# Caps the model size, and therefore the data broadcast and collected: 2 MB per language during training.
MAX_LANGUAGES = 200
EXAMPLES_PER_TASK = 500
# One in this many examples is held out for temperature calibration.
CALIBRATION_ONE_IN = 6
TEMPERATURES = np.geomspace(0.05, 20, 201)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `examples_per_language` distinct texts are sampled from each language."""

    examples_per_language: int = 3_000
    epochs: int = 3
    learning_rate: float = 0.3
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums `z` and the squared gradient sums `n`."""
        denominator = (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: sorted language labels, IDF vector, feature-by-language weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        features, values = tfidf(text, self.idf)
        return values @ self.weights.take(features, axis=0) / self.temperature

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = np.exp(_log_softmax(self.logits(text)))
        return self.languages[probabilities.argmax()], probabilities.max()

    def on_workers(self, df: DataFrame) -> WorkerLocal[LanguageModel]:
        return WorkerLocal(
            df.sparkSession,
            LanguageModel,
            self.languages,
            self.idf,
            self.weights,
            self.temperature,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and its probability `score`.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties go
    to the first language in sort order. Only the text column is read and rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with the output names are replaced.
    """
    worker_model = model.on_workers(docs)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict_batch(texts: list[str]) -> pa.Array:
        return pa.array(map(worker_model.get().predict, texts), result_type)

    return with_struct_fields(
        docs, map_texts(predict_batch, "lang_pred string, score double", text_column)
    )


def fit_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on rows with a label and at least one letter. If there are none, return a model with no languages.

    The IDF is computed over all such rows. The weights and temperature are fitted on a sample capped by `training`:
    each language's distinct texts with the smallest hashes, so that duplicates cannot dominate the sample.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    labelled = docs.select(text_column, col(label_column).cast("string")).toDF(
        "text", "lang"
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_hash = xxhash64(lit("sample"), "text")
    hash_counts = materialize_as_table(
        labelled.groupBy("lang", sample_hash.alias("draw")).count()
    )
    language_counts = dict(
        hash_counts.groupBy("lang").sum("count").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    if not language_counts:
        return LanguageModel([], np.zeros(N_FEATURES), np.zeros((N_FEATURES, 0)))

    idf = _compute_idf(labelled, sum(language_counts.values()))
    label = (array_position(lit(list(language_counts)), col("lang")) - 1).cast("int")
    sampled = top_per_group(
        hash_counts, ["lang"], ["draw"], training.examples_per_language
    )
    _, min_hashes, max_hashes = zip(
        *sorted(sampled.groupBy("lang").agg(F.min("draw"), F.max("draw")).collect())
    )
    examples = labelled.filter(sample_hash <= lit(list(max_hashes))[label]).select(
        "text", label.alias("label")
    )
    examples = materialize_as_table(examples.distinct())

    # Never hold out a language's lowest-hash text, so that even a language with a single text has training data.
    is_holdout = (
        pmod(xxhash64("text"), lit(CALIBRATION_ONE_IN)) == 0
    ) & ~sample_hash.isin(*min_hashes)
    model = LanguageModel(
        list(language_counts),
        idf,
        _train_weights(
            examples.filter(~is_holdout), idf, len(language_counts), training
        ),
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter(is_holdout), model)
    )


def ngram_features(text: str) -> np.ndarray:
    """Return the hashed feature index of every character n-gram in the lowercased, space-padded text."""
    characters = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), "<u4"
    ) + np.uint32(1)
    hashes = [characters]
    for offset in range(1, LONGEST_NGRAM):
        hashes.append(hashes[-1][:-1] * CHAIN + characters[offset:])
    return np.concatenate(hashes) * SPREAD >> np.uint32(32 - FEATURE_BITS)


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature indices and their L2-normalized (1 + ln count) * idf values."""
    features, counts = np.unique(ngram_features(text), return_counts=True)
    values = (1 + np.log(counts)) * idf.take(features)
    return features, values / (math.sqrt(values @ values) or 1.0)


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature. Unseen features get 0, since nothing can be learned about them."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_frequencies = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for texts in batch_texts(batch["text"]):
                for text in texts:
                    # NumPy increments a repeated index only once, so each feature counts once per document.
                    doc_frequencies[ngram_features(text).astype(np.intp)] += 1
        seen_features = np.flatnonzero(doc_frequencies)
        yield pa.record_batch(
            {"feature": seen_features, "df": doc_frequencies[seen_features]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, df bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("df").alias("df")).toArrow()
    idf = np.zeros(N_FEATURES)
    idf[np.asarray(totals["feature"])] = 1 + np.log(
        (1 + n_docs) / (1 + np.asarray(totals["df"]))
    )
    return idf


def _train_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, training: TrainingConfig
) -> np.ndarray:
    """Train on (text, label) rows for the configured number of epochs and return the weights."""
    n_shards = max(1, math.ceil(examples.count() / EXAMPLES_PER_TASK))
    state = np.zeros((2, N_FEATURES, n_languages))
    for epoch in range(training.epochs):
        keyed = examples.withColumn("turn", xxhash64(lit(epoch), "text", "label"))
        state += (
            _run_epoch(
                keyed.withColumn("share", pmod("turn", lit(n_shards))),
                idf,
                state,
                training,
            )
            / n_shards
        )
    return training.weights(*state)


def _run_epoch(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch from the same FTRL `state` (z, n) and return the sum of the state deltas."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        local_idf, initial_state = broadcast_params.value
        z, n = local_state = initial_state.copy()
        for example in shard.sort_by("turn").to_pylist():
            features, values = tfidf(example["text"], local_idf)
            old_z = z.take(features, axis=0)
            old_n = n.take(features, axis=0)
            weights = training.weights(old_z, old_n)
            errors = np.exp(_log_softmax(values @ weights))
            errors[example["label"]] -= 1
            gradient = np.outer(values, errors)
            n[features] = new_n = old_n + gradient**2
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / training.learning_rate * weights
            )
        deltas = (local_state - initial_state).reshape(2, -1)
        indices = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            {"cell": indices, "pull": deltas[0, indices], "squares": deltas[1, indices]}
        )

    shard_deltas = examples.groupBy("share").applyInArrow(
        train_shard, "cell bigint, pull double, squares double"
    )
    totals = (
        shard_deltas.groupBy("cell")
        .agg(F.sum("pull").alias("pull"), F.sum("squares").alias("squares"))
        .toArrow()
    )
    broadcast_params.unpersist()
    total_delta = np.zeros((2, state[0].size))
    total_delta[:, np.asarray(totals["cell"])] = np.asarray(totals["pull"]), np.asarray(
        totals["squares"]
    )
    return total_delta.reshape(state.shape)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature with the lowest cross-entropy, or 1 if there are no examples or only one language.

    The targets are smoothed to allow for one more wrong label than was observed (Platt, 1999). Otherwise a model that
    classifies a small calibration set perfectly would be overconfident.
    """
    worker_model = model.on_workers(examples)

    def compute_logits(texts: list[str]) -> pa.Array:
        return to_lists(np.array([worker_model.get().logits(text) for text in texts]))

    scored = examples.select(
        "label", map_texts(compute_logits, "array<double>", "text").alias("logits")
    ).toArrow()
    if len(scored) == 0 or len(model.languages) == 1:
        return 1.0
    logits = to_matrix(scored["logits"])
    label_smoothing = 1 / (len(scored) + 2)
    targets = np.full(logits.shape, label_smoothing / (len(model.languages) - 1))
    targets[np.arange(len(scored)), np.asarray(scored["label"])] = 1 - label_smoothing
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: np.sum(
                targets * _log_softmax(logits / temperature)
            ),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
