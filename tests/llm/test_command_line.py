"""CLI tests. All URLs and secrets used here are synthetic."""

from random import Random

import numpy as np
import pytest

from panelrisk.frames import create_local_df
from panelrisk.llm.__main__ import main
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *options):
        main([job, str(tmp_path), f"{tmp_path}/result", *map(str, options)])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_job


def test_url_verdicts_applies_block_list_file(spark, tmp_path, run):
    urls = ["https://a.bad.test/", "https://ok.test/", "https://ok.test/ad", None]
    pages_df = create_local_df(spark, enumerate(urls), "page_id long, url string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "list.txt").write_text(
        "# ok.test\n\n  Bad.test  # spam\r\nok.test/ad\n"
    )
    verdicts_df = run("url_verdicts", "--block-list", tmp_path / "list.txt")
    expected = list(enumerate(["block", "allow", "block", "allow"]))
    assert_same_rows(verdicts_df.select("page_id", "verdict"), expected)


def test_secret_report_classifies_using_triaged_findings(spark, tmp_path, run):
    rng, names = Random(3), ["commit", "password"]
    triaged_findings = [
        (rng.randbytes(20).hex(), "", f"{names[n]} = ", "", n) for n in [0, 1] * 200
    ]
    schema = "value string, path string, before string, after string, label int"
    create_local_df(spark, triaged_findings, schema).write.parquet(
        f"{tmp_path}/triaged"
    )
    doc_rows = [
        (n, None, f"{name} = {rng.randbytes(20).hex()}") for n, name in enumerate(names)
    ]
    docs_df = create_local_df(
        spark, doc_rows, "doc_id long, source string, text string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = run("secret_report", "--findings", tmp_path / "triaged")
    assert_same_rows(report_df.select("doc_id", "is_secret"), [(0, False), (1, True)])


@pytest.mark.parametrize(
    ("dtype", "options"), [("<u2", []), ("<u4", ["--token-bytes", 4])]
)
def test_document_lengths_counts_tokens_in_binary_files(tmp_path, run, dtype, options):
    np.array([1, 2, 9, 9, 3], dtype).tofile(tmp_path / "shard.bin")
    counts_df = run("document_lengths", "--separator", 9, *options)
    assert_same_rows(counts_df.select("doc_no", "tokens"), [(0, 2), (1, 0), (2, 1)])


def test_exits_when_required_option_is_missing(run):
    with pytest.raises(SystemExit):
        run("document_lengths")
