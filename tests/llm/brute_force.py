"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

from tests.llm.corpora import corpus_order


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def remove_duplicate_spans(
    rows: list[tuple], tokenize: Callable[[str], Sequence], window: int
) -> list[tuple]:
    """Return (document ID, token count, removed spans, remaining tokens) for each row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=corpus_order):
        tokens = tokenize(row[1])
        duplicate_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(tokens[start : start + window])
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(tokens)), duplicate_mask.__getitem__)
            if is_dup
        ]
        remaining_tokens = [
            token for token, is_dup in zip(tokens, duplicate_mask) if not is_dup
        ]
        results[row] = (
            row[0],
            len(tokens),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_tokens,
        )
    return [results[row] for row in rows]


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    tokens = utf8(text).lower().split()
    starts = range(max(len(tokens) - shingle_words + 1, min(len(tokens), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + shingle_words]), 42) for i in starts
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits))


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted([components[left], components[right]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def hamming_components(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)
