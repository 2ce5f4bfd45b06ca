"""Fixtures for corpus data directories and Spark settings that force large-table query plans."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxgap.llm.bpe import Vocabulary
from rxgap.session import session_settings
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(autouse=True)
def joins_and_batches_as_for_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxBytesPerBatch": "100k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


def _write_corpus(folder, rows):
    dtypes = ["int64", "str", "str"]
    ids, texts, sources = (
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes)
    )
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, ids)
    quality_labels = pa.array(
        [None if text is None else int(len(text) > 4) for _, text, _ in rows], "int32"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": sources, **extra_cols}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality_labels, **extra_cols}),
        folder / "labels.parquet",
    )
    html = pa.array([text and text * 3 for _, text, _ in rows], "str")
    pq.write_table(
        pa.table({"page_id": ids, "url": sources, "html": html, **extra_cols}),
        folder / "pages.parquet",
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize tests over realistic, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_dir")
