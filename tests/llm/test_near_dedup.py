import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgap.llm import near_dedup, queries
from rxgap.llm.arrays import lengths_to_offsets
from rxgap.llm.hyperminhash import BUCKETS, estimate_jaccard, build_sketches
from rxgap.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rxgap.llm.similarity import Similarity
from tests.helpers import assert_same_rows, read_table_records, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, words


def sketch_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    offsets = lengths_to_offsets([num_shared + num_unique] * num_pairs)
    return tuple(
        build_sketches(np.sort(side).ravel(), offsets)
        for side in (hashes[:, : num_shared + num_unique], hashes[:, num_unique:])
    )


def replace_words(original: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(original)), num_edits),
            words(seed, num_edits),
        )
    )
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(original))


def test_near_duplicates_matches_brute_force(spark, corpus_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(corpus_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, corpus_dir), brute_force.near_duplicates(texts)
    )


def test_oversized_buckets_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 12)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXT_BYTES", 12_000)
    # Variants of one text with similarity near the threshold, plus unrelated texts that share one passage.
    variants = [
        replace_words(words(0, 120), 2 + seed % 3, seed) for seed in range(1, 120)
    ]
    overlapping_texts = [
        f"{generate_text(200, 60)} {generate_text(seed, 5 + seed % 25)}"
        for seed in range(300, 400)
    ]
    texts = list(enumerate(variants + overlapping_texts + variants[:1] * 100))
    expected = brute_force.near_duplicates(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(find_near_duplicates(documents(spark, texts)), expected)


def test_cluster_is_not_retiled_for_each_shared_band(spark, monkeypatch):
    original_tiles = near_dedup._tiles
    member_counts = []

    def tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    # Synthetic near-duplicates of one text, plus two variants just below the similarity threshold.
    original = words(0, 300)
    variants = [replace_words(original, 1, seed) for seed in range(1, 150)]
    texts = list(
        enumerate(
            [
                " ".join(original),
                *variants,
                replace_words(original, 12, 200),
                replace_words(original, 12, 201),
            ]
        )
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)),
        brute_force.near_duplicates(texts),
    )
    assert len(member_counts) == 2 and max(member_counts) < 2 * len(texts)


def test_threshold_is_exact_and_matches_are_transitive(spark):
    # Shingle overlaps of 60/80 and 45/60 are exactly at the 0.75 Jaccard threshold; 33/45 is below it.
    prefixes = [
        (3, generate_text(0, 84)),
        (4, generate_text(0, 64)),
        (2, generate_text(0, 49)),
        (1, generate_text(0, 37)),
    ]
    docs_df = documents(spark, [*prefixes, (5, None), (6, "")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[0] for row in collect_rows(deduped_df)) == [1, 2, 5, 6]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00\xa0 \t\x0c", max_size=60), min_size=2, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in Similarity(shingle_size).shingle_sets(
            pa.array(texts, pa.string())
        )
    ]
    raw_sets = [brute_force.shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize("shared, own", [(6, 1), (60, 10), (1200, 200)])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(shared, own):
    left, right = sketch_pairs(2000, shared, own)
    width = Similarity().band_width
    assert (
        (left == right)[:, : BUCKETS // width * width]
        .reshape(2000, -1, width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert Similarity().may_link(left, right, shared + own, shared + own).all()
    assert estimate_jaccard(left, right, shared + own, shared + own)[
        0
    ].mean() == pytest.approx(0.75, abs=0.005)


def test_jaccard_estimate_corrects_for_random_collisions():
    left, right = sketch_pairs(4000, 0, 1000)
    collision_rate = np.mean((left == right) & (left < 1 << 15))
    assert collision_rate > 1e-4
    assert abs(estimate_jaccard(left, right, 1000, 1000)[0].mean()) < collision_rate / 4
