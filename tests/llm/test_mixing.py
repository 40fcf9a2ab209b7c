from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from panelrisk.frames import create_local_df
from panelrisk.llm import jobs
from panelrisk.llm.mixing import fit_sampling_rates, mix_domains, compute_mixing_rates
from tests.llm.made_up import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

POSTERIORS_SCHEMA = "tokens long, posterior array<double>"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 200, lang), lang)
        for lang in ("en", "de", "fr")
        for _ in range(30)
    ]
    edge_case_rows = [(None, "en"), ("", "de"), ("unlabelled words", None)]
    return with_conflicting_columns(
        create_local_df(spark, rows + edge_case_rows, "text string, domain string")
    )


def fitted_rates(spark, token_counts, posteriors, weights, **settings):
    posteriors_df = create_local_df(
        spark, zip(token_counts.tolist(), posteriors.tolist()), POSTERIORS_SCHEMA
    )
    plan = fit_sampling_rates(posteriors_df, weights, **settings)
    return (
        plan,
        np.array(posteriors_df.select(plan.rate(col("posterior"))).collect()).ravel(),
    )


def test_soft_memberships_meet_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([1.0, 0.4, 0.3], 400)
    weights = [0.3, 0.3, 0.4]
    plan, rates = fitted_rates(spark, token_counts, posteriors, weights, tolerance=1e-3)
    tokens_by_domain = (rates * token_counts) @ posteriors
    assert np.allclose(tokens_by_domain / token_counts.sum(), weights, atol=3e-3)
    assert (
        np.allclose(tokens_by_domain, plan.expected_tokens)
        and rates.min() == 0
        and rates.max() > 4
    )


def test_upsamples_rare_domain_and_redistributes_missing_domain_weight(spark):
    token_counts = np.array([990, 10])
    posteriors = np.array([[1.0, 0, 0], [0, 1.0, 0]])
    plan, rates = fitted_rates(
        spark, token_counts, posteriors, [1, 1, 5], token_budget=396
    )
    assert plan.target_tokens == (198, 198, 0) and np.allclose(rates, [0.2, 19.8])
    assert np.allclose(plan.expected_tokens, plan.target_tokens)


def test_infeasible_target_warns_and_returns_best_effort_plan(spark):
    with pytest.warns(RuntimeWarning, match=r"for targets of \[500.0, 500.0\]"):
        plan, _ = fitted_rates(spark, np.array([1_000]), np.array([[0.9, 0.1]]), [1, 1])
    assert np.allclose(plan.expected_tokens, [900, 100])


@pytest.mark.parametrize("budget", [None, 1_000_000])
def test_domains_with_one_percent_of_tokens_reach_target_shares(
    spark, labelled, budget
):
    rng = Random(3)
    languages = ["de", "fr", *["en"] * 98]
    rows = [(n, generate_text(rng, 32, lang), lang) for n, lang in enumerate(languages)]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, lang string")
    target_weights = {"en": 0.5, "de": 0.25, "fr": 0.25}
    total_tokens = budget or 3_200
    mixed_pdf = (
        mix_domains(docs_df, labelled, target_weights, budget)
        .drop("text", "posterior")
        .toPandas()
    )
    shares = (mixed_pdf.groupby("lang").tokens.sum() / total_tokens).to_dict()
    assert [shares["de"], shares["fr"]] == pytest.approx([0.25, 0.25], abs=1e-3)
    assert shares["en"] == pytest.approx(0.5, abs=15 * 32 / total_tokens)
    for _, doc_copies in mixed_pdf.groupby("doc_id"):
        assert sorted(doc_copies.copy_no) == list(range(doc_copies.copies.iloc[0]))


def test_handles_multilingual_and_edge_case_documents(spark, labelled):
    rng = Random(2)
    rows = [(n, generate_text(rng, 40, "en" if n % 4 else "de")) for n in range(400)]
    bilingual_text = f"{generate_text(rng, 96, 'en')} {generate_text(rng, 32, 'de')}"
    rows += [
        (400, bilingual_text),
        (401, None),
        (402, " "),
        (403, generate_text(rng, 60_000, "fr")),
        (None, bilingual_text),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[1]])
    target_weights = {"en": 1, "de": 1, "es": 1}

    rates = compute_mixing_rates(
        docs_df, labelled, target_weights, token_budget=16_000
    ).collect()
    rates_by_id = {row.doc_id: row for row in rates}
    assert np.allclose(rates_by_id[400].posterior, [0.75, 0.25, 0, 0], atol=1e-3)
    assert (
        rates_by_id[1].rate
        < rates_by_id[400].rate
        == rates_by_id[None].rate
        < rates_by_id[0].rate
    )
    excluded_doc_counts = [
        (rates_by_id[n].tokens, rates_by_id[n].copies) for n in (401, 402, 403)
    ]
    assert excluded_doc_counts == [(0, 0), (0, 0), (60_000, 0)]
    expected_tokens = sum(
        row.rate * row.tokens * np.array(row.posterior) for row in rates
    )
    sampled_tokens = sum(
        row.copies * row.tokens * np.array(row.posterior) for row in rates
    )
    assert np.allclose(expected_tokens, [8_000, 8_000, 0, 0], atol=5)
    assert np.allclose(sampled_tokens, expected_tokens, atol=900)

    mixed_rows = (
        mix_domains(docs_df, labelled, target_weights, token_budget=16_000)
        .select("doc_id", "copy_no")
        .collect()
    )
    assert_same_rows(
        mixed_rows, [(row.doc_id, n) for row in rates for n in range(row.copies)]
    )


def test_handles_empty_inputs(spark, labelled):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "c")])
    assert not mix_domains(docs_df.limit(0), labelled, {"en": 1}).collect()
    assert_same_rows(
        compute_mixing_rates(docs_df, labelled.limit(0), {"en": 1}).select("rate"),
        [(1,), (1,)],
    )


def test_job_language_shares_match_target_weights(spark, sample_dir):
    rates_df = jobs.domain_mixing_rates(spark, sample_dir)
    grouped_by_lang = rates_df.join(
        jobs.read(spark, sample_dir, "documents"), "doc_id"
    ).groupBy("lang")
    tokens_by_lang = dict(grouped_by_lang.agg(expr("sum(rate * tokens)")).collect())
    shares = {
        lang: total / sum(tokens_by_lang.values())
        for lang, total in tokens_by_lang.items()
    }
    assert shares == pytest.approx(jobs.TARGET_WEIGHTS, abs=0.01)
