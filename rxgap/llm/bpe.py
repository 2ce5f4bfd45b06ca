"""Byte-level BPE encoding and decoding. Rows are processed within their partitions, without a shuffle."""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from rxgap.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    list_array,
    list_view,
    concat_ranges,
    slices_by_size,
    split_batches,
)
from rxgap.llm.batches import limit_arrow_batch_size
from rxgap.llm.documents import doc_id, text_or_empty
from rxgap.llm.merge_tree import PairMerger
from rxgap.llm.pieces import split_texts

# Pre-tokenization pattern for the 50k byte-level vocabularies, and the default vocabulary file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Block sizes for encoding and decoding. BPE merges run only once per distinct piece in a block.
_BLOCK_BYTES = 4 << 20
_BLOCK_TOKENS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks``, which also serve as token ids, and the pre-tokenization ``pattern``."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if regex.compile(self.pattern).groups:
            raise ValueError(
                "a split pattern must have no capturing groups; write them as (?:...)"
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line, by default from the TOKENIZER_DIR directory."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def first_free_id(self) -> int:
        """The highest token id plus one, usable as an end-of-document token."""
        return max(self.ranks.values()) + 1


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text, without special tokens, and return ``doc_id`` and ``token_ids``.

    If ``decode`` is set, the ids are also decoded into a binary ``decoded`` column in the same pass. Null text produces
    no tokens, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate document ids are preserved, other
    columns are dropped, and empty input produces empty output.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            encoder = encoder or _Encoder(broadcast_ranks.value, pattern)
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": _decode(ids, encoder.tokens)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id bigint, token_ids array<int>" + ", decoded binary" * decode,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and a binary ``decoded`` column.

    The result may contain partial UTF-8 characters. It is null if the array is null or contains a null or unknown id.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        dict(vocabulary.ranks)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_table = _build_token_table(broadcast_ranks.value)
        for batch in batches:
            ids = batch["token_ids"]
            for block in slices_by_size(
                np.asarray(pc.list_value_length(ids).fill_null(0)), _BLOCK_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "decoded": _decode(ids[block], token_table),
                    }
                )

    limit_arrow_batch_size(encoded_df.sparkSession)
    token_ids_df = encoded_df.select(
        doc_id(), col("token_ids").try_cast("array<int>").alias("token_ids")
    )
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self.tokens = _build_token_table(ranks)
        self._merger = PairMerger(ranks)
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces_by_text = split_texts(texts, self._pattern)
        pieces = pa.concat_arrays(pieces_by_text).cast(pa.binary()).dictionary_encode()
        ids, starts, counts = self._encode_distinct(pieces.dictionary)
        piece_indices = np.asarray(pieces.indices)
        offsets = lengths_to_offsets(counts[piece_indices])[
            lengths_to_offsets([len(text) for text in pieces_by_text])
        ]
        return list_array(
            ids[concat_ranges(starts[piece_indices], counts[piece_indices])], offsets
        )

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids and each piece's start offset and token count. In-vocabulary pieces skip merging."""
        vocab_ids = pc.index_in(pieces, self.tokens)
        in_vocab = np.asarray(vocab_ids.is_valid())
        merged_ids, offsets = self._merger.merge(*byte_view(pieces.filter(~in_vocab)))
        starts = len(merged_ids) + np.cumsum(in_vocab) - 1
        counts = np.ones(len(pieces), np.int64)
        starts[~in_vocab], counts[~in_vocab] = offsets[:-1], np.diff(offsets)
        return (
            np.concatenate([merged_ids, vocab_ids.drop_null()]).astype(np.int32),
            starts,
            counts,
        )


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup array from token id to bytes, with nulls for unassigned ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


def _decode(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    ids, offsets = list_view(id_lists)
    in_range = (ids >= 0) & (ids < len(token_table))
    token_bytes = token_table.take(
        pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
    )
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(list_array(token_bytes, offsets), b""), None
    )
