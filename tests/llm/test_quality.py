"""Test the quality classifier against reference implementations and on held-out labels."""

import re
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from rolesieve.llm import queries
from rolesieve.llm.network import Layers, NetworkSettings, fit_network
from rolesieve.llm.quality import THRESHOLD, QualitySettings, train_quality_model
from rolesieve.llm.random_indexing import (
    IndexingSettings,
    WordVectors,
    compute_context_sums,
    fit_word_vectors,
    hash_words,
    index_entry,
    get_word_slots,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    copy_with_corrupted_labels,
)
from tests.support import get_query_plan, rows, table

SMALL_SETTINGS = IndexingSettings(dimensions=16, slot_bits=8)
TEXTS = [
    "One, two; one!! Éa🚀 x",
    "",
    "alone",
    " \n",
    "a b\ta b a",
    generate_text(1, 300),
]


def reference_word_hashes(text: str) -> list[np.ndarray]:
    """Split the text into words and hash each one separately."""
    words = re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", text)
    return [hash_words(pa.array([word]))[0] for word in words]


def labels(spark, records):
    return table(spark, "doc_id bigint, quality int, text string", records)


def test_context_sums_match_reference(spark):
    texts = [*TEXTS, TEXTS[0], None]
    expected = np.zeros((256, 17), dtype=np.int64)
    for hashes in (reference_word_hashes(text or "") for text in texts):
        for i, word_hash in enumerate(hashes):
            for offset in (
                step for step in (-2, -1, 1, 2) if 0 <= i + step < len(hashes)
            ):
                expected[get_word_slots(word_hash, SMALL_SETTINGS), -1] += 1
                for entry_idx in range(SMALL_SETTINGS.nonzeros):
                    dim, sign = index_entry(hashes[i + offset], entry_idx, 16)
                    expected[
                        get_word_slots(word_hash, SMALL_SETTINGS), (dim + offset) % 16
                    ] += sign
    assert (
        compute_context_sums(make_documents_df(spark, enumerate(texts)), SMALL_SETTINGS)
        == expected
    ).all()


def test_words_in_same_context_have_similar_vectors(spark):
    templates = {
        "feed the {} fresh meat": ("cat", "dog"),
        "we drove {} to town": ("cars", "vans"),
    }
    sentences = [
        template.format(word) for template, words in templates.items() for word in words
    ]
    texts = [f"{generate_text(i, 20)} {sentences[i % 4]}" for i in range(80)]
    vectors = fit_word_vectors(make_documents_df(spark, enumerate(texts)))
    words, _ = hash_words(pa.array(["cat dog cars vans"]))
    cat, dog, cars, vans = vectors.table[get_word_slots(words, vectors.settings)]
    assert min(cat @ dog, cars @ vans) > 0.9 and abs(cat @ cars) < 0.5


def test_pooling_returns_mean_std_and_log_counts():
    vectors = WordVectors(
        np.random.default_rng(1).random((256, 16), np.float32), SMALL_SETTINGS
    )
    for text, pooled in zip(TEXTS, vectors.pooled(pa.array(TEXTS)), strict=True):
        slots = [
            get_word_slots(word_hash, SMALL_SETTINGS)[0]
            for word_hash in reference_word_hashes(text)
        ]
        embeddings = vectors.table[slots].astype(float) if slots else np.zeros((1, 16))
        counts = (
            len(slots),
            len(set(slots)),
            fmean([slots.count(slot) for slot in slots] or [0]),
        )
        expected = [
            *embeddings.mean(axis=0),
            *embeddings.std(axis=0),
            *np.log1p(counts),
        ]
        assert pooled == pytest.approx(expected, abs=1e-6)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(30, 4))
    targets = rng.integers(2, size=30)
    layers = Layers(*(rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1)))

    def compute_loss() -> float:
        log_odds = layers.output(layers.hidden(inputs))
        squared_norm = (layers.hidden_weights**2).sum() + (
            layers.output_weights**2
        ).sum()
        penalties = 0.2 * np.abs(layers.hidden_weights).sum() + 0.05 * squared_norm
        return (np.logaddexp(0, log_odds) - targets * log_odds).mean() + penalties

    for params, grads in zip(
        layers, layers.gradient(inputs, targets, 0.2, 0.1), strict=True
    ):
        for idx, grad in np.ndenumerate(grads):
            base_loss = compute_loss()
            params[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(grad, abs=1e-4)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(3).normal(size=(2_000, 2))
    same_sign = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1_000], same_sign[:1_000], NetworkSettings())
    assert fmean((network.log_odds(points[1_000:]) > 0) == same_sign[1_000:]) > 0.96


def test_scores_edge_case_documents(spark):
    def make_text(seed: int, n_words: int = 40) -> str:
        # Every third text is a synthetic low-quality example.
        return generate_text(seed, n_words).replace(
            " ", " of the " if seed % 3 else "!! ### "
        )

    docs = make_documents_df(
        spark,
        [*((i, make_text(i)) for i in range(90)), (1, make_text(1)), (None, None)],
    )
    valid_labels = [(i, int(i % 3 > 0)) for i in range(90)]
    edge_case_labels = [(1, 0), (None, 0), (2, None), (500, 1)]
    model = train_quality_model(
        docs,
        labels(spark, valid_labels + edge_case_labels),
        QualitySettings(max_examples=80),
    )

    unseen = [
        make_text(99),
        make_text(100),
        make_text(100),
        make_text(101, 100_000),
        None,
        "",
    ]
    test_df = make_documents_df(spark, enumerate(unseen))
    junk, good, duplicate, long, null, empty = dict(
        rows(model.score(test_df), "doc_id", "score")
    ).values()
    assert (
        0 <= junk < THRESHOLD < good == duplicate <= 1
        and long > junk
        and 0 <= null == empty <= 1
    )
    filtered_df = model.drop_poor(test_df.filter("doc_id < 3"))
    assert filtered_df.columns == test_df.columns and rows(filtered_df, "doc_id") == [
        (1,),
        (2,),
    ]
    assert "Exchange" not in get_query_plan(
        model.score(spark.range(3).selectExpr("string(id) AS text"))
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        empty_df := make_documents_df(spark, []), labels(spark, [])
    )
    assert (
        rows(model.score(make_documents_df(spark, [(1, "a b"), (2, None)])), "score")
        == [(0.5,)] * 2
    )
    assert model.score(empty_df).isEmpty()


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    # Texts with the synthetic marker are labelled good with probability 0.2, the rest with 0.8.
    rng = np.random.default_rng(4)
    markers = ["", " $$ " * 5]
    docs = make_documents_df(
        spark, [(i, generate_text(i, 10) + markers[i % 2]) for i in range(3_000)]
    )
    targets = [int(rng.random() < (0.8, 0.2)[i % 2]) for i in range(3_000)]
    model = train_quality_model(docs, labels(spark, list(enumerate(targets[:2_000]))))
    scored = rows(model.score(docs.filter("doc_id >= 2000")), "doc_id", "score")
    confidence = fmean(max(score, 1 - score) for _, score in scored)
    accuracy = fmean((score > 0.5) == targets[doc_id] for doc_id, score in scored)
    assert model.temperature > 1.5 and confidence == pytest.approx(accuracy, abs=0.06)


def test_low_quality_class_has_high_held_out_f1(spark, data_dirs):
    result = queries.score_quality(spark, data_dirs["medium"])
    labelled_df = result.join(
        queries.read_table(spark, data_dirs["medium"], "labels"), "doc_id"
    )
    pairs = rows(labelled_df.filter("held_out"), "predicted", "quality")
    assert 2 * pairs.count((0, 0)) / sum(pair.count(0) for pair in pairs) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, data_dirs, tmp_path):
    corrupted_dir = copy_with_corrupted_labels(
        data_dirs["tiny"], tmp_path, "quality", lambda x: 1 - x, 0, 5
    )
    actual, expected = (
        queries.score_quality(spark, path)
        for path in (corrupted_dir, data_dirs["tiny"])
    )
    assert rows(actual) == rows(expected)
