import time

import pytest
from pyspark.errors import PythonException

from rxgap.llm.task_files import list_files, write_task_files
from tests.helpers import assert_same_rows


def write_numbers(spark, folder, refused=None):
    """Write IDs 0-3 as single bytes across two files. The task with ID ``refused`` waits for the other, then fails."""
    marker = folder.parent / "first task finished"

    def serialize(batches):
        for batch in batches:
            if refused in batch["id"].to_pylist():
                deadline = time.monotonic() + 10
                while not marker.exists() and time.monotonic() < deadline:
                    time.sleep(0.05)
                time.sleep(0.2)
                raise ValueError("refused")
            yield bytes(batch["id"].to_pylist()), batch
        marker.touch()

    return write_task_files(
        spark.range(0, 4, 1, 2), str(folder), ".bin", serialize, "id bigint"
    )


def test_failed_job_leaves_no_visible_files_and_can_be_retried(spark, tmp_path):
    folder = tmp_path / "numbers"
    with pytest.raises(PythonException, match="refused"):
        write_numbers(spark, folder, refused=3)
    assert list_files(spark, str(folder)).count() == 0

    manifest_df = write_numbers(spark, folder)
    first_path, second_path = (
        f"file:{folder}/part-00000{partition_id}.bin" for partition_id in range(2)
    )
    assert_same_rows(
        manifest_df,
        [(0, first_path), (1, first_path), (2, second_path), (3, second_path)],
    )
    assert_same_rows(
        list_files(spark, str(folder)), [(first_path, 2), (second_path, 2)]
    )
    assert [file.read_bytes() for file in sorted(folder.glob("part-*"))] == [
        b"\0\1",
        b"\2\3",
    ]
