"""Test language identification against reference implementations and on held-out data."""

from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from rolesieve.llm import language, queries
from rolesieve.llm.language import Ftrl, LanguageSettings, train_language_model
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    copy_with_corrupted_labels,
)
from tests.support import rows, table

SETTINGS = LanguageSettings()
TO_CYRILLIC = str.maketrans("abdeéiklmnorstu", "абдеёиклмнорсту")


def test_ngrams_are_counted_within_each_text():
    texts = ["", "Abab", "ÉÉ🚀 a", "abc" * 1_000]
    counts = language.count_ngrams(pa.array(texts), SETTINGS)
    for text, start, end in zip(texts, counts.bounds, counts.bounds[1:]):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values[start:end]) == sorted(expected.values())
    empty_table = language.NgramTable(
        np.zeros(1 << SETTINGS.hash_bits, int), np.ones(1)
    )
    features = language.tfidf(pa.array(texts), empty_table, SETTINGS)
    assert features.row_sums(features.values**2) == pytest.approx(1)


def test_unregularised_ftrl_matches_adagrad():
    settings = LanguageSettings(l1=0, l2=0)
    rng = np.random.default_rng(1)
    ftrl, (weights, sum_squared_grads) = Ftrl(*np.zeros((2, 5, 3)), settings), np.zeros(
        (2, 5, 3)
    )
    for features, label in zip(
        rng.random((50, 5)), rng.integers(0, 3, 50), strict=True
    ):
        ftrl.learn(np.arange(5), features, label)
        gradient = np.outer(
            features, language.softmax(features @ weights) - np.eye(3)[label]
        )
        sum_squared_grads += gradient**2
        weights -= (
            settings.alpha * gradient / (settings.beta + np.sqrt(sum_squared_grads))
        )
    assert ftrl.weights() == pytest.approx(weights)
    assert (
        not Ftrl(ftrl.z, ftrl.n, LanguageSettings(l1=np.abs(ftrl.z).max()))
        .weights()
        .any()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_multi_learner_model_handles_edge_cases(spark):
    records = [(generate_text(i, 9), "xx") for i in range(200)] + [
        ("one copy", "xx")
    ] * 300
    records += [(generate_text(i, 9).translate(TO_CYRILLIC), "yy") for i in range(30)]
    train_df = table(
        spark, "text string, lang string", [*records, (None, "zz"), ("a", None)]
    )
    settings = LanguageSettings(rows_per_language=100, rows_per_learner=20)
    model = train_language_model(train_df, settings)
    assert model.languages == ["xx", "yy"]
    texts = [None, "", "12 🚀!", "сестра", generate_text("new", 100_000), "сестра"]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = rows(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "yy",
        "xx",
        "yy",
    ]
    assert [0.5 < score <= 1 for *_, score in predictions] == [False] * 3 + [True] * 3
    assert model.predict(make_documents_df(spark, [])).isEmpty()
    untrained_predictions = train_language_model(train_df.limit(0)).predict(docs)
    assert set(rows(untrained_predictions, "lang_pred", "score")) == {("und", 0.0)}


def test_trains_on_invalid_utf8_and_weights_only_observed_ngrams(spark):
    # The second text deliberately contains an invalid UTF-8 byte.
    train_df = spark.sql("VALUES ('ab', 'xx'), (string(X'63FF'), 'yy')").toDF(
        "text", "lang"
    )
    model = train_language_model(train_df)
    assert rows(model.predict(train_df), "lang", "lang_pred") == [
        ("xx", "xx"),
        ("yy", "yy"),
    ]
    assert model.weights.shape == (2, 16) and not model.weights[:, 0].any()
    tied_predictions = replace(model, weights=0 * model.weights).predict(train_df)
    assert rows(tied_predictions, "lang_pred", "score") == [("xx", 0.5)] * 2
    with pytest.raises(ValueError, match="More than 1 languages"):
        train_language_model(train_df, LanguageSettings(max_languages=1))


def test_held_out_labels_do_not_affect_predictions(spark, data_dirs, tmp_path):
    corrupted_dir = copy_with_corrupted_labels(
        data_dirs["tiny"], tmp_path, "lang", lambda _: "xx", 0, 5
    )
    actual, expected = (
        queries.identify_languages(spark, path)
        for path in (corrupted_dir, data_dirs["tiny"])
    )
    assert rows(actual) == rows(expected)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dirs):
    labels = dict(
        rows(queries.read_documents(spark, data_dirs["small"]), "doc_id", "lang")
    )
    result = queries.identify_languages(spark, data_dirs["small"]).collect()
    held_out = [row for row in result if row.held_out]
    accuracy = fmean(row.lang_pred == labels[row.doc_id] for row in held_out)
    assert len(result) == len(labels) and accuracy >= 0.98
    assert fmean(row.score for row in held_out) == pytest.approx(accuracy, abs=0.03)
