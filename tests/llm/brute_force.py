"""Brute-force reference implementations of the operators, for corpora that fit in a single process."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations


def removed_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's maximal byte spans covered by previously seen windows, and its remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining
    return results


def shingles(text: str | None, words: int) -> frozenset[tuple]:
    """Return the distinct word shingles. A text shorter than ``words`` forms one shingle, unless it has no words."""
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + words])
        for i in range(max(len(tokens) - words + 1, bool(tokens)))
    )


def similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    """Return the id pairs, smaller id first, whose sets overlap with Jaccard similarity >= ``threshold``."""
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def components(ids: list[int], pairs: set[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    labels = {doc_id: doc_id for doc_id in ids}
    while pending_edges := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
