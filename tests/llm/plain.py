"""Naive pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from xxhash import xxh64_intdigest

Documents = Sequence[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_ngrams(tokens: Sequence[str], n: int) -> list[str]:
    return [" ".join(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def compute_mixture_targets(
    sizes: dict, weights: dict, total_budget: float, max_epochs: float = 3
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining_budget, total_weight = total_budget - sum(targets.values()), sum(
            weights[source] for source in uncapped
        )
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | allocations
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def remove_duplicate_windows(documents: Documents, window_size: int) -> list[list[str]]:
    """Return each document's words, excluding n-grams also found in a document with a lower ID."""
    min_doc_ids: dict[str, int] = {}
    for doc_id, text in documents:
        if doc_id is not None:
            for ngram in build_ngrams(words(text), window_size):
                min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    result = []
    for doc_id, text in documents:
        duplicate_positions: set[int] = set()
        for position, ngram in enumerate(build_ngrams(words(text), window_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(position, position + window_size))
        result.append(
            [
                word
                for position, word in enumerate(words(text))
                if position not in duplicate_positions
            ]
        )
    return result


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = build_ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            f"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = build_ngrams(tokens, min(4, len(tokens))) if tokens else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def cluster_by_hamming_distance(
    fingerprints: Iterable[int], max_distance: int = 4
) -> dict[int, int]:
    nodes = sorted(set(fingerprints))
    pairs = ((left, right) for i, left in enumerate(nodes) for right in nodes[:i])
    return find_connected_components(
        nodes,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    remaining_capacities: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - size)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= size
    return len(remaining_capacities)
