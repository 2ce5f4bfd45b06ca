import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgap.llm import queries, substring_dedup
from rxgap.llm.bwt import build_lcp_array, build_suffix_array
from rxgap.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows, get_final_plan, read_table_records
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpus import documents, generate_text


def collect_dedup_results(docs_df, min_length=50):
    rows = remove_repeated_passages(docs_df, min_length).collect()
    return sorted(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 20),
)
def test_lcp_array_matches_common_prefix_lengths(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == [0, *expected, 0]


def test_suffix_array_is_sorted_when_positions_do_not_fit_in_sort_keys():
    data = np.random.default_rng(0).integers(0, 2, (1 << 21) + 1, np.uint8)
    prefixes = sum(
        np.roll(data, -offset).astype(np.int64) << (11 - offset) for offset in range(12)
    )
    assert np.all(np.diff(prefixes[build_suffix_array(data, 12)]) >= 0)


def test_repeated_passages_matches_brute_force(spark, corpus_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(corpus_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in remove_duplicate_substrings(texts)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_removes_only_substrings_seen_in_earlier_documents(spark):
    texts = [
        (1, "abcdabcd"),
        (2, "xabcx-bcdab-dabcabcd"),
        (3, "cdxa"),
        (4, "ab-d!"),
        (5, "bcd"),
    ]
    assert collect_dedup_results(documents(spark, texts), 4) == [
        (1, 8, (), b"abcdabcd"),
        (2, 20, ((6, 11), (12, 20)), b"xabcx--"),
        (3, 4, (), b"cdxa"),
        (4, 5, ((0, 4),), b"!"),
        (5, 3, (), b"bcd"),
    ]


@pytest.mark.parametrize("length", [1, 13, 50])
def test_splitting_skewed_routes_does_not_miss_duplicates(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "MAX_RUNS_PER_ROUTE", 2)
    passage = generate_text(-1, 30)
    texts = [
        (
            i,
            f"{generate_text(i % 70, 6)} {passage} {generate_text(i % 45, 9)}"
            + "ab" * (i % 40),
        )
        for i in range(200)
    ]
    assert collect_dedup_results(
        documents(spark, texts), length
    ) == remove_duplicate_substrings(texts, length)


def test_texts_are_shuffled_once(spark, tiny_dir):
    plan = get_final_plan(queries.repeated_passages(spark, tiny_dir))
    assert plan.count("ReusedExchange") == 2


def test_chunk_size_does_not_affect_results(spark):
    texts = [
        (
            i,
            f"{generate_text(i % 50, 12)} {generate_text(i, 8)} {generate_text(i % 7, 15)}",
        )
        for i in range(150)
    ]
    result_df = remove_repeated_passages(documents(spark, texts), max_chunk_bytes=500)
    assert sorted((row.doc_id, bytes(row.kept)) for row in result_df.collect()) == [
        (doc_id, deduped_text)
        for doc_id, _, _, deduped_text in remove_duplicate_substrings(texts)
    ]


def test_chunk_pair_count_grows_at_most_linearly_with_corpus_size():
    pairs_per_byte = [
        (size / substring_dedup.choose_chunk_bytes(size)) ** 2 / size
        for size in (10**12, 10**13, 10**14)
    ]
    assert pairs_per_byte == pytest.approx([1 / 64] * 3, rel=1e-3)
    assert (
        substring_dedup.choose_chunk_bytes(0)
        == substring_dedup.choose_chunk_bytes(10**11)
        == substring_dedup.MIN_CHUNK_BYTES
    )
