"""Test the language classifier's sparsity, and its accuracy and calibration on held-out texts."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from nearkin.llm import language as module
from nearkin.llm.language import (
    MAX_LANGUAGES,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    ngram_features,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "text string, lang string"
LANGUAGES = list(SYLLABLES)


def make_labelled_rows(seeds):
    return [
        (generate_text(seed, 2 + seed % 20, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def fitted(spark):
    invalid_rows = [(None, "xx"), ("123", "yy"), (generate_text(1), None)]
    rows = (
        make_labelled_rows(range(900))
        + invalid_rows
        + [("αβγ δεζ ηθι", "rare")]
        + make_labelled_rows([5]) * 450
    )
    return fit_language_model(spark.createDataFrame(rows, SCHEMA))


def test_predicts_language_of_held_out_texts(fitted):
    assert fitted.languages == [*LANGUAGES, "rare"]
    predictions = [
        (fitted.predict(text), language)
        for text, language in make_labelled_rows(range(1_000, 1_300))
    ]
    assert (
        np.mean(
            [
                predicted == language and score > 0.5
                for (predicted, score), language in predictions
            ]
        )
        >= 0.99
    )
    assert fitted.predict("δεζ αβγ")[0] == "rare"


def test_edge_cases_are_classified_iff_text_contains_a_letter(spark, fitted):
    docs = create_edge_case_df(spark)
    result_df = identify_languages(docs, fitted)
    rows = result_df.collect()
    assert_rows_equal([row[:2] for row in rows], make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in fitted.languages and 0.25 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert_columns_preserved(result_df, docs, ["lang_pred", "score"])


def test_long_text_is_not_truncated(fitted):
    assert fitted.predict("." * 200_000 + generate_text(1, language="bb"))[0] == "bb"


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(0)
    rows = make_labelled_rows(range(4_000))
    noisy_rows = [
        (text, lang if rng.random() < 0.6 else rng.choice(LANGUAGES))
        for text, lang in rows
    ]
    model = fit_language_model(spark.createDataFrame(noisy_rows[:3_000], SCHEMA))
    predictions, scores = zip(*(model.predict(text) for text, _ in noisy_rows[3_000:]))
    accuracy = np.mean(
        [
            predicted == lang
            for predicted, (_, lang) in zip(predictions, noisy_rows[3_000:])
        ]
    )
    assert accuracy > 0.68 and np.mean(scores) == pytest.approx(accuracy, abs=0.05)


def test_idf_uses_all_rows_and_l1_penalty_yields_sparse_weights(spark):
    rows = make_labelled_rows(range(600))
    model = fit_language_model(
        spark.createDataFrame(rows, SCHEMA),
        training=TrainingConfig(examples_per_language=20, l1=0.2),
    )
    doc_freqs = np.bincount(
        np.concatenate([np.unique(ngram_features(text)) for text, _ in rows])
    )
    seen_features = np.flatnonzero(doc_freqs)
    assert np.allclose(
        model.idf[seen_features], 1 + np.log(601 / (1 + doc_freqs[seen_features]))
    )
    assert 0 < np.count_nonzero(model.weights) < model.weights[seen_features].size / 2
    assert (
        np.mean([model.predict(text)[0] == language for text, language in rows]) > 0.95
    )


def softmax(logits):
    return [1 / sum(math.exp(other - logit) for other in logits) for logit in logits]


def test_training_matches_per_coordinate_ftrl_updates(spark, fitted):
    config = TrainingConfig(epochs=2)
    z = defaultdict(float)
    n = defaultdict(float)
    rows = [
        (text, LANGUAGES.index(language))
        for text, language in make_labelled_rows(range(30))
    ]
    examples = spark.createDataFrame(rows, "text string, label int")

    def compute_weight(coord):
        if abs(z[coord]) <= config.l1:
            return 0.0
        rate = config.learning_rate / (config.smoothing + math.sqrt(n[coord]))
        return -(z[coord] - math.copysign(config.l1, z[coord])) / (1 / rate + config.l2)

    for epoch in range(config.epochs):
        for text, label in examples.orderBy(
            xxhash64(lit(epoch), "text", "label")
        ).collect():
            values = dict(zip(*module.tfidf(text, fitted.idf)))
            probs = softmax(
                [
                    sum(
                        x * compute_weight((feature, c))
                        for feature, x in values.items()
                    )
                    for c in range(3)
                ]
            )
            for coord in [(feature, c) for feature in values for c in range(3)]:
                gradient = values[coord[0]] * (probs[coord[1]] - (coord[1] == label))
                sigma = (
                    math.sqrt(n[coord] + gradient**2) - math.sqrt(n[coord])
                ) / config.learning_rate
                z[coord] += gradient - sigma * compute_weight(coord)
                n[coord] += gradient**2
    expected = np.zeros((module.N_FEATURES, 3))
    for coord in z:
        expected[coord] = compute_weight(coord)
    assert expected.any() and np.allclose(
        module._train_weights(examples, fitted.idf, 3, config),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_fitted_temperature_minimizes_loss(spark, fitted):
    rows = [
        (text, (LANGUAGES.index(lang) + (i % 5 == 0)) % 3)
        for i, (text, lang) in enumerate(make_labelled_rows(range(48)))
    ]
    model = replace(fitted, temperature=1.0)
    labelled_logits = [(model.logits(text), label) for text, label in rows]

    def compute_loss(temperature):
        return -sum(
            (49 / 50 if c == label else 1 / 150) * math.log(prob)
            for logits, label in labelled_logits
            for c, prob in enumerate(softmax(logits / temperature))
        )

    actual = module._fit_temperature(
        spark.createDataFrame(rows, "text string, label int"), model
    )
    assert actual == min(module.TEMPERATURES, key=compute_loss) != 1


def test_ties_resolve_to_first_language(fitted):
    assert replace(fitted, weights=np.zeros_like(fitted.weights)).predict("word") == (
        "aa",
        pytest.approx(0.25),
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([("one", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, verdict):
    model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    assert_rows_equal(
        identify_languages(documents(spark, ["word"]), model).select(
            "lang_pred", "score"
        ),
        [verdict],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).withColumn("text", lit("word")),
            label_column="id",
        )
