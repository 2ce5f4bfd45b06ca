import hashlib
import random
import sys
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgap.llm import queries
from rxgap.llm.arrays import byte_view
from rxgap.llm.bpe import Vocabulary, decode_documents, encode_documents
from rxgap.llm.merge_tree import PairMerger
from rxgap.operators.reshape import create_small_df
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    read_table_records,
    collect_rows,
)
from tests.llm.corpus import documents

SINGLE_BYTES = {bytes([value]): value for value in range(256)}
# Synthetic vocabulary in which some tokens have a lower rank than their subtokens.
SMALL_RANKS = SINGLE_BYTES | {
    b"aba": 256,
    b"aa": 257,
    b"ab": 258,
    b"aaaa": 259,
    b"bb": 260,
    b"abb": 261,
    b"baab": 262,
}


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def naive_bpe_encode(piece: bytes) -> list[int]:
    parts = [bytes([value]) for value in piece]
    while pairs := [
        (SMALL_RANKS[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in SMALL_RANKS
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [SMALL_RANKS[part] for part in parts]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("ab", max_size=20) | st.text("ab", min_size=60, max_size=140),
        max_size=12,
    )
)
def test_pair_merger_merges_leftmost_lowest_rank_pair(pieces):
    ids, offsets = PairMerger(SMALL_RANKS).merge(
        *byte_view(pa.array(pieces, pa.string()))
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [naive_bpe_encode(piece.encode()) for piece in pieces]


def test_bpe_round_trip_matches_tiktoken(spark, corpus_dir, encoding):
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        ids = encoding.encode_ordinary(doc["text"] or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"] or "")
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert_same_rows(result_df, expected)


def test_unusual_character_tokenization_matches_tiktoken(spark, vocabulary, encoding):
    rng = random.Random(1)
    alphabet = [
        *"aZ9 '\n\t\r\x00\x1c\x1f\x85\xa0\u2003\u200b\u3000é½٣漢🙂\u0301!",
        "'ll",
        "'S",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)] + [
        " " * 5000 + "x",
        "ab" * 4000,
        "1" * 3000,
    ]
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts)), partitions=1), vocabulary
    )
    assert dict(collect_rows(encoded_df)) == {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in enumerate(texts)
    }
    assert_same_rows(
        decode_documents(encoded_df, vocabulary),
        list(enumerate(map(str.encode, texts))),
    )


@pytest.mark.parametrize("lead", "a1")
def test_unicode_letter_and_number_classes_match_tiktoken(spark, lead):
    # Synthetic vocabulary in which the leading character merges with any next byte in the same piece.
    probe_vocab = Vocabulary(
        SINGLE_BYTES
        | {lead.encode() + token: 256 + rank for token, rank in SINGLE_BYTES.items()}
    )
    encoding = tiktoken.Encoding(
        "probe",
        pat_str=probe_vocab.pattern,
        mergeable_ranks=probe_vocab.ranks,
        special_tokens={},
    )
    pairs = [
        lead + chr(code)
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(pairs[start : start + 10_000]) for start in range(0, len(pairs), 10_000)
    ]
    encoded_rows = (
        encode_documents(documents(spark, list(enumerate(texts))), probe_vocab)
        .toArrow()
        .to_pylist()
    )
    assert len(encoded_rows) == len(texts)
    assert all(
        row["token_ids"] == encoding.encode_ordinary(texts[row["doc_id"]])
        for row in encoded_rows
    )


def test_in_vocabulary_piece_encodes_to_single_token_without_shuffle(spark):
    docs_df = create_small_df(
        spark, [(1, "baab"), (2, "baabb")], "doc_id bigint, text string"
    )
    encoded_df = encode_documents(docs_df, Vocabulary(SMALL_RANKS))
    assert dict(collect_rows(encoded_df)) == {1: [262], 2: [98, 257, 260]}
    assert "Exchange" not in get_final_plan(encoded_df)


def test_decode_returns_null_for_invalid_token_ids(spark):
    rows = [(1, [258, 195]), (2, []), (3, None), (4, [97, None]), (5, [263]), (6, [-1])]
    encoded_df = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")
    decoded_df = decode_documents(encoded_df, Vocabulary(SMALL_RANKS))
    assert_same_rows(
        decoded_df,
        [(1, b"ab\xc3"), (2, b""), (3, None), (4, None), (5, None), (6, None)],
    )


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="capturing"):
        Vocabulary(SINGLE_BYTES, r"(a)+|[^a]")
