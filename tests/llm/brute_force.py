"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations, groupby


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def word_count(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def near_duplicates(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for _, text, *_ in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and labels[left] != labels[right]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    ids_by_label = {}
    for label, row in zip(labels, rows):
        ids_by_label.setdefault(label, []).append(row[0])
    min_id_by_label = {
        label: min(ids, key=id_order) for label, ids in ids_by_label.items()
    }
    components = [min_id_by_label[label] for label in labels]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, components)
    ]


def remove_duplicate_substrings(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    """Return each row's ID, original byte count, removed spans and remaining bytes."""
    seen, result = set(), []
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: id_order(row[0])), key=lambda row: row[0]
    ):
        texts = [(row[1] or "").encode() for row in group]
        for text in texts:
            mask = bytearray(len(text))
            for start in range(len(text) - min_length + 1):
                if text[start : start + min_length] in seen:
                    mask[start : start + min_length] = b"\1" * min_length
            spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
            result.append(
                (
                    doc_id,
                    len(text),
                    spans,
                    bytes(byte for byte, removed in zip(text, mask) if not removed),
                )
            )
        seen.update(
            text[start : start + min_length]
            for text in texts
            for start in range(len(text) - min_length + 1)
        )
    return result
