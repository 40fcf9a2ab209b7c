from random import Random

import numpy as np
import pytest

from panelrisk.frames import create_local_df
from panelrisk.llm import token_counts
from panelrisk.llm.token_counts import count_tokens, list_token_files
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows


@pytest.mark.parametrize("section", [5, token_counts.SECTION_BLOCKS])
@pytest.mark.parametrize(
    ("dtype", "separator", "block"), [("<u2", 0x0101, 7), ("<u4", 70_000, 1)]
)
def test_token_counts_match_document_lengths(
    spark, tmp_path, monkeypatch, dtype, separator, block, section
):
    monkeypatch.setattr(token_counts, "SECTION_BLOCKS", section)
    rng = Random(block)
    files = {
        "many docs é%41.bin": ([rng.randint(0, 20) for _ in range(60)], 0, b""),
        "long.bin": ([6, 0, 0, 3_000, 7], 0, b""),
        "cut_off.bin": ([3], 40, b"\x01"),
        "no_separator.bin": ([], 9, b""),
        "empty.bin": ([], 0, b""),
    }
    expected = []
    for name, (lengths, tail_length, trailing_bytes) in files.items():
        token_ids = []
        for doc_no, length in enumerate(
            [*lengths, tail_length] if tail_length else lengths
        ):
            expected.append(
                (name, doc_no, len(token_ids), length, doc_no < len(lengths))
            )
            # Two adjacent tokens can contain the separator's bytes at an unaligned offset.
            token_ids += rng.choices([0x0100, 0x0001], k=length)
            token_ids += [separator] * (doc_no < len(lengths))
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + trailing_bytes
        )

    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = create_local_df(
        spark, [(None, 8), ("/nowhere", None)], "path string, length long"
    )
    dirty_files_df = with_conflicting_columns(
        files_df.union(files_df).union(invalid_df)
    )
    counts = count_tokens(dirty_files_df, separator, dtype, block).collect()
    assert_same_rows(
        [(row.path.rpartition("/")[2], *row[1:]) for row in counts], expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert not count_tokens(
        list_token_files(spark, str(tmp_path)), separator=0
    ).collect()
