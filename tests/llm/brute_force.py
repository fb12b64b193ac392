"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import TextsById


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def marked_spans(mask: list[bool]) -> list[dict]:
    runs = (
        list(run)
        for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def without_repeated_windows(
    texts: TextsById, window_size: int
) -> dict[int, tuple[str, list[dict]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        removed = [False] * len(doc_words)
        for start in range(len(doc_words) - window_size + 1):
            if (ngram := tuple(doc_words[start : start + window_size])) in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(ngram)
        results[doc_id] = " ".join(
            word for word, is_removed in zip(doc_words, removed) if not is_removed
        ), marked_spans(removed)
    return results


def longest_repeats(texts: TextsById, length: int) -> dict[int, int]:
    ngrams = [
        (doc_id, tuple(doc_words[start : start + length]))
        for doc_id, doc_words in zip(texts, map(words, texts.values()))
        for start in range(len(doc_words) - length + 1)
    ]
    counts = Counter(ngram for _, ngram in ngrams)
    repeat_lengths = {doc_id: length for doc_id, ngram in ngrams if counts[ngram] > 1}
    return repeat_lengths and repeat_lengths | longest_repeats(texts, 2 * length)


def without_repeated_passages(
    texts: TextsById, length: int
) -> dict[int, tuple[bytes, list[dict]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        ngrams, removed = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], [False] * len(data)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed[start : start + length] = [True] * length
        seen.update(ngrams)
        results[doc_id] = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        ), marked_spans(removed)
    return results


def shingle_set(text: str | None, length: int) -> set[tuple[bytes, ...]]:
    doc_words = [word.encode().lower() for word in words(text)]
    return {
        tuple(doc_words[start : start + length])
        for start in range(max(len(doc_words) - length + 1, min(len(doc_words), 1)))
    }


def links(texts: TextsById, length: int, threshold: float) -> set[tuple[int, int]]:
    shingles = {doc_id: shingle_set(text, length) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
    }


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def allocate_budget(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_epochs * sizes[source]
        for source in shares
        if shares[source] > max_epochs * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | allocate_budget(
            sizes, uncapped_weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else shares
    )


def maximal_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    candidates = [
        (sum(scores[start:end]), start - end, start, end)
        for start, end in combinations(range(len(scores) + 1), 2)
    ]
    score, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best_segment = offset + start, offset + end - 1, score
    return [
        *maximal_segments(scores[:start], offset),
        best_segment,
        *maximal_segments(scores[end:], offset + end),
    ]
