"""All documents in these tests are synthetic, including their toxic content and PII."""

from random import Random

import pytest

import corpus_pipeline
from panelrisk.frames import create_local_df
from tests.llm.made_up import SYLLABLES, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_file_mtimes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_input_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            create_local_df(spark, tables.get(name, []), schema)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)
    languages = ["en", "en", *SYLLABLES]
    texts = {n: generate_text(rng, 80, languages[n % 6]) for n in range(300)}
    toxic_ids = set(range(0, 300, 7))
    texts |= {n: f"stupid {texts[n]} idiot" for n in toxic_ids}
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 60_000)
    texts |= {
        300: f"5tup1d {generate_text(rng, 80)} i d i o t",
        301: texts[1],
        302: long_text,
        303: f"{long_text} more",
        304: f"{generate_text(rng, 50)} {benchmark_text.upper()} {generate_text(rng, 50)}",
        305: f"{generate_text(rng, 50)} ann@mail.example.org",
        306: None,
        307: "",
    }
    rows = [
        (
            n,
            text,
            languages[n % 6] if n < 300 else None,
            None,
            len(text) if text else None,
        )
        for n, text in texts.items()
    ]
    label_rows = [(n, None, int(n in toxic_ids)) for n in range(300)]
    data_dir = write_input_tables(
        spark,
        tmp_path / "in",
        documents=[*rows, rows[2]],
        labels=label_rows,
        benchmark=[(1, benchmark_text)],
    )

    output_dir = tmp_path / "out"
    mixed_df = corpus_pipeline.run(spark, data_dir, str(output_dir))
    expected_ids = set(texts)
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    for name, dropped_ids in zip(
        stage_names, (toxic_ids | {300}, {301, 303, 307}, {304}, set())
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        stage_rows = stage_df.collect()
        expected_ids -= dropped_ids
        assert (
            stage_df.dtypes == input_dtypes
            and {row.doc_id for row in stage_rows} == expected_ids
        ), name

    texts[305] = texts[305].replace("ann@mail.example.org", "[EMAIL]")
    assert len(stage_rows) == len(expected_ids) and all(
        row.text == texts[row.doc_id] for row in stage_rows
    )
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in stage_rows
        if row.text
    )
    tokens_by_lang = dict(
        mixed_df.fillna({"lang": "en"}).groupBy("lang").sum("tokens").collect()
    )
    token_budget = sum(len(row.text.split()) for row in stage_rows if row.text)
    shares = {
        lang: total / token_budget
        for lang, total in tokens_by_lang.items()
        if lang != "en"
    }
    assert shares == pytest.approx({"de": 0.2, "es": 0.2, "fr": 0.2}, abs=0.01)

    mtimes = get_file_mtimes(output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in stage_names]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).count()
        == mixed_df.count()
    )
    assert get_file_mtimes(output_dir) == mtimes


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("toxicity", [None, 1, 1, 2, 3, 4]),
        ("near_duplicates", [None, 1, 3]),
        ("decontamination", [None, 1, 1, 2, 3, 4]),
        ("personal_data", [None, 1, 1, 2, 3, 4]),
        ("mixing", [None, 1, 1, 2]),
    ],
)
def test_each_stage_handles_nulls_ties_and_duplicates(spark, tmp_path, name, kept_ids):
    text = generate_text(Random(2), 40)
    long_text = generate_text(Random(3), 70_000)
    rows = [(None, long_text, None, None, None), *[(1, text, "en", "a", 7)] * 2]
    rows += [
        (2, text, "en", None, None),
        (3, None, None, None, None),
        (4, "", "en", "a", 0),
    ]
    edge_case_tables = {
        "labels": [(None, None, 1), (1, 1, None)],
        "benchmark": [(None, None), (1, "")],
    }
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["documents"]))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_input_tables(spark, tmp_path, **edge_case_tables)
    )
    assert_same_rows([(row.doc_id,) for row in result_df.collect()], zip(kept_ids))


def test_empty_tables_pass_through(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_input_tables(spark, tmp_path)).collect()
