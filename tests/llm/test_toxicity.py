"""The insults and their obfuscated variants in these tests are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from panelrisk.llm import jobs
from panelrisk.llm.deobfuscation import (
    Deobfuscator,
    count_ngrams,
    encode_ngrams,
    build_lattice,
)
from panelrisk.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.made_up import make_documents_df, make_labels_df, generate_text
from tests.support import assert_same_rows

INSULTS = ("idiot", "stupid", "loser", "trash")


@pytest.fixture(scope="module")
def corpus():
    rng = Random(7)
    word_pairs = (
        rng.choices(INSULTS if n % 5 == 0 else ["good", "hello"], k=2)
        for n in range(600)
    )
    return [
        f"{generate_text(rng, 20)} {' '.join(pair)} {generate_text(rng, 20)}"
        for pair in word_pairs
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(len(corpus))] + [
        (None, 1),
        (900, None),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, [*enumerate(corpus), (900, None)]),
        make_labels_df(spark, labels),
    )


def test_character_model_is_fit_on_all_documents(model, corpus):
    assert np.array_equal(
        model.deobfuscator.costs, Deobfuscator(count_ngrams(corpus)).costs
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t, l0$3r", "you idiot, loser"),
        ("so s t u p i d today", "so stupid today"),
        ("t.r.a.s.h and tr@sh!!", "trash and trash!!"),
        ("idiiiiot stuupid goooood st*pid", "idiot stupid good stupid"),
        ("i d 1 0 t", "idiot"),
        ("you i  d  i  o  t", "you idiot"),
        ("so s - t - u - p - 1 - d today", "so stupid today"),
        ("l. o. s. e. r.", "loser."),
        ("id\u200biot t\u00adr\u00ada\u00ads\u00adh", "idiot trash"),
        ("good - hello  a  good. x - y", "good - hello  a  good. x - y"),
        ("good hello! version 2.0 costs $5\n", "good hello! version 2.0 costs $5\n"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert list(model.deobfuscator.restored(["", written])) == ["", meant]


@pytest.mark.parametrize(
    "written", ["1d1*t", "l 0 s s", "$7uuu9", "a-1!!", "t.r.4.5", "l. 0. s"]
)
def test_decode_finds_minimum_cost_path(model, written):
    decoder, costs = model.deobfuscator, {}
    for path in product(*build_lattice(written)):
        text = "".join(candidate for candidate, _ in path)
        ngrams = encode_ngrams(
            decoder.symbols[[ord(character) for character in text + " "]]
        )
        cost = decoder.costs[ngrams].sum() + sum(cost for _, cost in path)
        costs[text] = min(cost, costs.get(text, np.inf))
    assert np.isclose(
        costs[decoder.decode(build_lattice(written))], min(costs.values())
    )


def test_filters_and_scores_obfuscated_long_and_edge_case_rows(spark, model):
    rng = Random(8)
    long_text = generate_text(rng, 120_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "good"),
        (4, "good"),
        (None, "a" * 9_000),
    ]
    toxic_rows = [(5, "what a 5tup1d l o s e r"), (6, f"{long_text} trrrrash 1diot")]
    toxic_rows.append((None, "IDIOT loser"))
    docs = make_documents_df(spark, clean_rows + toxic_rows)

    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    scored = {row.doc_id: row for row in score_toxicity(docs, model).collect()}
    assert (
        0 <= scored[1].toxicity == scored[2].toxicity < 0.1 and scored[5].toxicity <= 1
    )
    assert scored[5].restored_text == "what a stupid loser"


def test_learning_a_word_requires_two_training_examples(spark):
    texts = [
        "good trash",
        "hello trash",
        "good loser",
        *(f"good hello {n}" for n in range(40)),
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 3)) for n in range(len(texts))])
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)
    filtered_df = drop_toxic(
        make_documents_df(spark, [(1, "trash, trash"), (2, "loser, loser")]), model
    )
    assert_same_rows(filtered_df.select("doc_id"), [(2,)])


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "idiot")])
    untrained = fit_toxicity_model(docs.limit(0), make_labels_df(spark, []))
    assert score_toxicity(docs, untrained).first().toxicity == 0
    assert not drop_toxic(docs.limit(0), untrained).collect()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_df = jobs.toxicity_scores(spark, sample_dir)
    rows = (
        scores_df.join(jobs.read(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= min_recall
        )
