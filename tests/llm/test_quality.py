import zlib
from random import Random

import numpy as np

from panelrisk.llm import jobs
from panelrisk.llm.attention import AttentionNetwork
from panelrisk.llm.quality import fit_quality_model, score_quality
from tests.llm.made_up import make_documents_df, make_labels_df, generate_text


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork.untrained(5, seed=1)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)
    bags = [rng.normal(size=(n, 5)) for n in (1, 4, 7)]
    labels = np.array([1, 0, 1])

    def compute_loss():
        encoded = map(network.encode, bags)
        scores = network.score(
            np.array([np.average(e.hidden, 0, e.attention) for e in encoded])
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    base_loss = compute_loss()
    for name, gradient in network.gradients(bags, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += delta
        assert np.isclose(
            compute_loss() - base_loss, (gradient * delta).sum(), rtol=1e-3, atol=0
        ), name
        network.weights[name] -= delta


def test_detects_single_spam_passage_and_scores_edge_cases(spark):
    rng = Random(2)

    def make_text(num_words: int, is_high_quality: bool) -> str:
        """Generate synthetic text, appending spam unless ``is_high_quality`` is true."""
        return generate_text(rng, num_words) + (
            "" if is_high_quality else " BUY!! NOW!!" * 40
        )

    rows = [(n, make_text(rng.randint(100, 1_500), n % 2)) for n in range(200)]
    model = fit_quality_model(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, n % 2) for n in range(200)]),
    )

    long_text = generate_text(rng, 120_000)
    unseen_rows = [(n, make_text(2_000, n % 2)) for n in range(20)]
    edge_cases = [
        (20, None),
        (21, ""),
        (22, " \n"),
        (23, long_text),
        (24, long_text + make_text(0, False)),
    ]
    docs = make_documents_df(
        spark, [*unseen_rows, *edge_cases, (None, unseen_rows[0][1]), unseen_rows[1]]
    )
    scored_df = score_quality(docs, model)
    assert scored_df.columns == docs.columns and scored_df.count() == docs.count()
    scores = dict(scored_df.select("doc_id", "quality").collect())
    assert all(round(scores[n]) == n % 2 for n in range(20))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[20] == scores[21] == scores[22] and scores[None] == scores[0]
    assert scores[24] < scores[23]


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    untrained = fit_quality_model(docs, make_labels_df(spark, [(1, None)]))
    assert score_quality(docs, untrained).first().quality == 0.5
    assert not score_quality(docs.limit(0), untrained).collect()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_df = jobs.quality_scores(spark, sample_dir)
    rows = scores_df.join(jobs.read(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    training_labels = jobs.load_training_labels(spark, sample_dir, "quality").collect()
    assert {row.doc_id for row in training_labels} == {
        row.doc_id for row in rows if not row.held_out
    }
    for label in (0, 1):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9
