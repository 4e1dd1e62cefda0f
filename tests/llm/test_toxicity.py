"""Tests for the toxicity grammar and model training. All insults and threats are synthetic."""

import random
from itertools import product

import pytest

from rolesieve.llm import queries
from rolesieve.llm.toxicity import THRESHOLD, train_toxicity_model
from rolesieve.llm.toxicity_grammar import ENGLISH, Grammar, build_lexicon
from rolesieve.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    copy_with_corrupted_labels,
)
from tests.support import rows, table

CLAUSE_SCORES = {
    "Some idiot parked here": [0.5],
    "You are an IDIOT": [1.0],
    "You’re a total idiot, a moron": [1.5],
    "You are not an idiot": [0.1],
    "No, that was fine but you idiot broke it": [1.0],
    "She said you are an idiot": [0.15],
    'The sign read "you idiot" in red': [0.15],
    'I read "it" and you are an idiot': [1.0],
    "I will kill you. Loser!": [2.0, 0.5],
    "I will never hurt you": [0.2],
    "We will kill the process": [0.1],
    "Kill the process if you like": [],
    "An idiom; scumble the paint": [],
}


def labels(spark, records):
    return table(spark, "doc_id bigint, toxic int", records)


def test_composed_transducer_weight_matches_sequential_application():
    def transduce(arcs, final_weights, symbols, state=0):
        if not symbols:
            return [("", final_weights[state])] if state in final_weights else []
        return [
            (arc.write + suffix, arc.weight * weight)
            for arc in arcs
            if (arc.source, arc.read) == (state, symbols[0])
            for suffix, weight in transduce(
                arcs, final_weights, symbols[1:], arc.target
            )
        ]

    rng = random.Random(1)
    transitions = list(product(range(3), "ab", "ab", range(3)))
    first, second = (
        [Arc(*arc, rng.random()) for arc in rng.sample(transitions, 14)] for _ in "12"
    )
    final_weights = {0: 0.5, 2: 1.0}
    composed = Transducer(0, first, final_weights).compose(
        Transducer(0, second, final_weights)
    )
    for symbols in product("ab", repeat=4):
        paths = transduce(first, final_weights, symbols)
        weights = [
            a * b
            for intermediate, a in paths
            for _, b in transduce(second, final_weights, intermediate)
        ]
        lattice = [{symbol: 1.0} for symbol in symbols]
        assert composed.best_weight(lattice) == pytest.approx(max(weights, default=0))


@pytest.mark.parametrize("text", CLAUSE_SCORES)
def test_clause_scores_depend_on_grammatical_structure(text):
    scores = [score for score, _ in Grammar().scored_clauses(text)]
    assert scores == pytest.approx(CLAUSE_SCORES[text])


def test_grammar_supports_multilingual_lexicon():
    spanish = {
        "insult": "Tonto",
        "target": "tú te",
        "negation": "nunca",
        "report": "dijo",
    }
    spanish |= {"intent": "voy", "violence": "matar"}
    grammar = Grammar(lexicon=build_lexicon(ENGLISH, spanish))
    text = "Tú eres tonto. Tú nunca eres tonto. Dijo que tú eres tonto. Te voy a matar. You idiot"
    scores = [score for score, _ in grammar.scored_clauses(text)]
    assert scores == pytest.approx([1.0, 0.1, 0.15, 2.0, 1.0])


def test_model_without_labels_drops_toxic_text_and_keeps_edge_case_rows(spark):
    benign_texts = [
        None,
        "",
        "You are not an idiot.",
        "Take out the trash.",
        "same",
        "same",
    ]
    toxic_texts = [
        f"{generate_text(1, 100_000)}. I will kill you",
        "You moron. You idiot.",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(benign_texts + toxic_texts), (None, "fine")]
    )
    model = train_toxicity_model(docs_df, labels(spark, [(None, 1), (0, None)]))
    scored_rows = rows(model.score(docs_df), "doc_id", "score", "clause")
    assert all(0 < score < 1 for _, score, _ in scored_rows)
    assert [row[2] for row in scored_rows if row[1] >= THRESHOLD] == [
        "i will kill you",
        "you moron",
    ]
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == [
        (None, "fine"),
        *enumerate(benign_texts),
    ]
    assert model.drop_toxic(make_documents_df(spark, [])).isEmpty()


def test_model_learns_new_stems_and_benign_exceptions_from_labels(spark):
    def make_text(i: int) -> str:
        return f"{generate_text(i, 20)} " + (
            f"zwyx{generate_text(-i, 1)}" if i % 4 == 0 else "zwyxful trash"
        )

    train_df = make_documents_df(spark, [(i, make_text(i)) for i in range(120)])
    train_labels = [(i, int(i % 4 == 0)) for i in range(120)]
    model = train_toxicity_model(
        train_df, labels(spark, train_labels * 2), max_examples=100
    )
    test_df = make_documents_df(spark, [(i, make_text(i)) for i in range(200, 208)])
    assert rows(model.drop_toxic(test_df), "doc_id") == [
        (i,) for i in range(200, 208) if i % 4
    ]
    assert model.grammar.insults["trash"] < 0.01


def test_held_out_f1_meets_threshold(spark, data_dirs):
    result_df = queries.score_toxicity(spark, data_dirs["medium"])
    labeled_df = result_df.join(
        queries.read_table(spark, data_dirs["medium"], "labels"), "doc_id"
    )
    pairs = rows(labeled_df.filter("held_out"), "predicted", "toxic")
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.93


def test_held_out_labels_do_not_leak_into_scores(spark, data_dirs, tmp_path):
    flipped_dir = copy_with_corrupted_labels(
        data_dirs["small"], tmp_path, "toxic", lambda x: 1 - x, 2, 4
    )
    flipped_df, baseline_df = (
        queries.score_toxicity(spark, path)
        for path in (flipped_dir, data_dirs["small"])
    )
    assert rows(flipped_df) == rows(baseline_df)


def test_query_predicts_no_toxicity_without_labels(spark, data_dirs, tmp_path):
    unlabeled_dir = copy_with_corrupted_labels(
        data_dirs["tiny"], tmp_path, "toxic", lambda _: None, 0, 1
    )
    assert set(rows(queries.score_toxicity(spark, unlabeled_dir), "predicted")) == {
        (0,)
    }
