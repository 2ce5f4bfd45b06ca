import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import read_table_records
from tests.llm import brute_force


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    encoded_rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    raw = read_table_records(corpus_dir, "documents")
    stage_outputs = (
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered, exact_deduped, near_deduped, mixed = stage_outputs
    for before, after in [
        (raw, filtered),
        (filtered, exact_deduped),
        (exact_deduped, near_deduped),
        (near_deduped, mixed),
    ]:
        assert {tuple(doc.items()) for doc in after} <= {
            tuple(doc.items()) for doc in before
        }
        assert bool(after) == bool(before)

    high_quality_ids = {
        label["doc_id"]
        for label in read_table_records(corpus_dir, "labels")
        if label["quality"]
    }
    assert len(high_quality_ids & {doc["doc_id"] for doc in filtered}) >= 0.99 * len(
        high_quality_ids
    )
    assert sorted(doc["text"] or "" for doc in exact_deduped) == sorted(
        {doc["text"] or "" for doc in filtered}
    )
    groups = brute_force.near_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in exact_deduped]
    )
    assert Counter(doc["doc_id"] for doc in near_deduped) == Counter(
        doc_id for doc_id, *_, is_kept in groups if is_kept
    )

    available_words, sampled_words = (
        sum(brute_force.word_count(doc["text"]) for doc in docs)
        for docs in (near_deduped, mixed)
    )
    assert available_words <= sampled_words <= 1.5 * available_words
    assert set(Counter(doc["text"] for doc in mixed).values()) <= {1, 2}
    digests = Counter(
        (doc["doc_id"], hashlib.sha256(doc["text"].encode()).hexdigest())
        for doc in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded_rows) == digests
