import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, substring_index

from rxgap.llm.token_files import count_tokens, write_token_files
from rxgap.operators.reshape import create_small_df
from tests.helpers import assert_same_rows

EOS_TOKEN_ID = 7


def count_tokens_by_file(spark, folder, **options):
    return count_tokens(spark, str(folder), EOS_TOKEN_ID, **options).withColumn(
        "path", substring_index("path", "/", -1)
    )


def make_tokens_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id bigint, token_ids array<int>"
    ).withColumn("path", lit("clashes"))


@pytest.mark.parametrize("block_tokens", [1, 3, 100])
def test_count_tokens_handles_documents_spanning_blocks(spark, tmp_path, block_tokens):
    folder = tmp_path / "with space%20"
    folder.mkdir()
    for name, ids in {
        "a": [1, 2, EOS_TOKEN_ID, EOS_TOKEN_ID, *[3] * 8, EOS_TOKEN_ID],
        "b": [EOS_TOKEN_ID, 4, 0x0700, 0],
        "c": [],
    }.items():
        np.array(ids, "<u2").tofile(folder / name)
    # Synthetic file truncated in the middle of a token.
    (folder / "d").write_bytes(
        np.array([1, 1, EOS_TOKEN_ID], "<u2").tobytes() + b"\x07"
    )
    assert_same_rows(
        count_tokens_by_file(spark, folder, block_tokens=block_tokens),
        [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 8, True)]
        + [
            ("b", 0, 0, 0, True),
            ("b", 1, 1, 3, False),
            ("d", 0, 0, 2, True),
            ("d", 1, 3, 0, False),
        ],
    )


@pytest.mark.parametrize("dtype", ["<u2", ">i4"])
def test_token_counts_match_written_documents(spark, tmp_path, dtype):
    rng = random.Random(3)
    rows = [
        (doc_id, rng.choices(range(8, 60_000), k=rng.choice([0, 1, 40, 5000])))
        for doc_id in range(60)
    ]
    rows += [(None, [9]), (60, None), (61, [9, 9]), (61, [9, 9])]
    manifest_df = write_token_files(
        make_tokens_df(spark, rows).repartition(3), str(tmp_path), EOS_TOKEN_ID, dtype
    )
    counts_df = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens=999
    )
    joined_df = counts_df.join(manifest_df, ["path", "ordinal"], "full").select(
        "doc_id", "n_tokens", "terminated"
    )
    assert_same_rows(
        joined_df, [(doc_id, len(ids or []), True) for doc_id, ids in rows]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_tokens_df(spark, rows), str(tmp_path), EOS_TOKEN_ID, dtype
        )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert (
        write_token_files(
            make_tokens_df(spark, []), str(tmp_path / "new"), EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert count_tokens_by_file(spark, tmp_path / "new").count() == 0


def test_failed_task_leaves_no_visible_files(spark, tmp_path):
    with pytest.raises(PythonException, match="must fit"):
        write_token_files(
            make_tokens_df(spark, [(1, [70_000])]), str(tmp_path), EOS_TOKEN_ID
        )
    assert not list(tmp_path.glob("part-*"))
