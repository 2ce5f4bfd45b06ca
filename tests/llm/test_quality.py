import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxgap.llm import quality, queries
from rxgap.llm.quality import (
    TrainingSettings,
    filter_quality_documents,
    score_quality,
    train_quality_model,
)
from rxgap.operators.reshape import create_small_df
from tests.helpers import assert_same_rows, read_table_records, collect_rows
from tests.llm.corpus import documents, generate_text, words


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_row_has_score_and_prediction(spark, corpus_dir):
    scored = queries.quality_scores(spark, corpus_dir).collect()
    assert len(scored) == len(read_table_records(corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all(row.held_out is is_held_out(row.doc_id) for row in scored)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table_records(sample_dir, "labels")
    scored = queries.quality_scores(spark, sample_dir).toArrow()
    predictions = dict(collect_rows(scored.select(["doc_id", "predicted"])))
    for quality_label in (0, 1):
        held_out_ids = filter(
            is_held_out,
            (label["doc_id"] for label in labels if label["quality"] == quality_label),
        )
        assert (
            np.mean([predictions[doc_id] == quality_label for doc_id in held_out_ids])
            >= 0.9
        )

    flipped_labels = [
        {**label, "quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored)


def test_sharded_training_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 4_000)
    phrases = ["wag tail dog", "dog tail wag"]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{phrases[doc_id % 2]} {generate_text(doc_id, 4)}")
            for doc_id in range(400)
        ],
    )
    model = train_quality_model(
        docs_df, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    )
    filtered_df = filter_quality_documents(docs_df.filter("doc_id >= 300"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[0] for row in collect_rows(filtered_df)) == list(
        range(301, 400, 2)
    )
    # Features at the end of a long document carry the same weight as those at the start.
    filler = " ".join(words(0, 60_000))
    long_docs_df = documents(
        spark, list(enumerate(filler + f" {phrase} ." * 9_000 for phrase in phrases))
    )
    assert_same_rows(score_quality(long_docs_df, model).drop("score"), [(0, 0), (1, 1)])


def test_single_update_matches_ftrl_formula(spark):
    # Only the bias is updated, with gradient -1/2: weight = (1/2 - l1) / ((beta + 1/2) / alpha + l2) = 0.4 / 1.
    settings = TrainingSettings(epochs=1, alpha=2, beta=1, l1=0.1, l2=0.25)
    docs_df = documents(spark, [(1, None), (1, None)])
    model = train_quality_model(
        docs_df, make_labels_df(spark, [(1, 1), (1, None), (2, 0)]), settings
    )
    assert [
        row[1] for row in collect_rows(score_quality(docs_df, model))
    ] == pytest.approx([1 / (1 + math.exp(-0.4))] * 2)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "")])
    assert_same_rows(
        score_quality(docs_df, train_quality_model(docs_df, make_labels_df(spark, []))),
        [(1, 0.5, 1), (2, 0.5, 1)],
    )
