"""All keys and passwords in these tests are synthetic, either hard-coded or from a seeded RNG."""

import string
from random import Random

import pytest

from panelrisk.frames import create_local_df
from panelrisk.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.made_up import (
    make_labels_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_files_df(spark, rows):
    df = create_local_df(spark, rows, "doc_id long, path string, text string")
    return with_conflicting_columns(df.repartition(2))


def generate_file_rows(count: int, seed: int) -> list[tuple]:
    """Generate file rows, with a secret in every fifth row.

    Negative examples differ only in the surrounding context, file path or composition of the value.
    """
    rng = Random(seed)
    rows = []
    characters = string.ascii_letters + string.digits
    for n in range(count):
        key = "".join(rng.choices(characters, k=rng.randint(20, 40)))
        path, name, value = [
            ("src/app.py", "apiKey", key),
            ("src/app.py", "checksum", key),
            ("tests/app.py", "apiKey", key),
            (
                "src/app.py",
                "apiKey",
                "".join(map(str.title, rng.sample(DICTIONARY, 5))),
            ),
            (
                "src/app.py",
                "apiKey",
                (string.digits + string.ascii_letters)[: len(key)],
            ),
        ][n % 5]
        rows.append(
            (
                n,
                path,
                f'{generate_text(rng, 6)} {name} = "{value}" {generate_text(rng, 6)}',
            )
        )
    return rows


@pytest.fixture(scope="module")
def findings(spark):
    labels_df = make_labels_df(
        spark, [(n, None if n == 7 else int(n % 5 == 0)) for n in range(500)]
    )
    candidates_df = find_candidates(make_files_df(spark, generate_file_rows(500, 1)))
    return candidates_df.join(labels_df["doc_id", "label"], "doc_id")


def test_forest_rejects_false_positives_in_unseen_files(spark, findings):
    results = scan_secrets(
        make_files_df(spark, generate_file_rows(200, 2)), fit_secret_model(findings)
    ).collect()
    assert len(results) == 200 and all(len(row.preview) == 4 for row in results)
    assert sum(row.is_secret != (row.doc_id % 5 == 0) for row in results) <= 2


def test_finds_candidates_and_offsets_in_edge_case_rows(spark):
    key = "a1B2c3D4e5F6g7H8i9"
    filler = generate_text(Random(3), 100_000)
    rows = [
        (1, None, f"😀 {key}, {key}==\n{key}"),
        (None, "p", "pw: 'hunter2!x' or 'unassigned'"),
    ]
    rows += [
        (2, "p", None),
        (3, "p", ""),
        (4, "p", f"{filler} {'x' * 200_000} {key}"),
        rows[0],
    ]
    candidates_df = find_candidates(make_files_df(spark, rows))
    expected = [(1, 2, key), (1, 22, f"{key}=="), (1, 43, key), (None, 5, "hunter2!x")]
    expected.append((4, len(filler) + 200_002, key))
    assert_same_rows(candidates_df.select("doc_id", "start", "value"), expected)
    assert not uses_python_udf(candidates_df)


def test_unquoted_values_and_url_credentials_are_candidates(spark):
    # These credentials are synthetic.
    key = "a1B2c3D4e5F6g7H8i9"
    cases = [
        ("😀 DB_PASSWORD=kT9xQz!m4Rw2\r\nPIN=42\nEMPTY=\nnext", ["kT9xQz!m4Rw2", "42"]),
        (f"db:\n  password:{' ' * 90}p@s&w # old", ["p@s&w"]),
        ("env: API_KEY=QwHzLkPvXnRtYbMcJd==", ["QwHzLkPvXnRtYbMcJd=="]),
        ("URL=postgres://ann:s3:c@t@db.example.org/app", ["s3:c@t"]),
        ("redis://:zq7@cache or https://tOkEn@example.org", ["zq7", "tOkEn"]),
        ("https://example.org/?user=ann&pwd=xY7;n=5, and", ["ann", "xY7", "5"]),
        (f"login(token={key})", [key]),
        (f"Authorization: Bearer {key}", ["Bearer", key]),
        (f"pw={'z' * 200_000}", ["z" * 200_000]),
    ]
    docs = make_files_df(spark, [(n, "p", text) for n, (text, _) in enumerate(cases)])
    candidates = find_candidates(docs).collect()
    expected = [
        (n, text.index(v), v) for n, (text, values) in enumerate(cases) for v in values
    ]
    assert_same_rows(
        [(row.doc_id, row.start, row.value) for row in candidates], expected
    )
    left_context = {(row.doc_id, row.value): row.before for row in candidates}
    assert left_context[3, "s3:c@t"] == "URL=postgres://ann:"
    assert left_context[7, key] == "Authorization: Bearer "


def test_untrained_model_flags_every_candidate(spark, findings):
    untrained = fit_secret_model(findings.limit(0))
    docs = make_files_df(spark, [(1, None, "0123456789abcdef")])
    assert scan_secrets(docs, untrained).first()[2:] == (0, 16, "0123", 1.0, True)
    assert not scan_secrets(docs.limit(0), untrained).collect()
