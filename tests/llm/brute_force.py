"""Brute-force reference implementations of the LLM data operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_pii_spans(text):
    spans = []
    for pii_type, pattern in _PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            weighted = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])
            )
            passes_luhn = sum(map(int, weighted)) % 10 == 0
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (pii_type == "card" and 14 <= len(digits) <= 19 and passes_luhn)
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def jaccard_groups(texts, n=5, threshold=Fraction(3, 4)):
    """Compare all pairs in `{doc_id: text}`; return `(doc_id, n_shingles, component_id, n_links)`."""
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - n + 1, 1) if words else 0)
        shingles[doc_id] = {b" ".join(words[start : start + n]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingles[a] & shingles[b])
            if overlap and overlap >= threshold * (min_size + max_size - overlap):
                degrees.update([a, b])
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def greedy_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, j):
        pairs = zip([*item[i:], None], [*text[j:], None])
        return next(
            length for length, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        matches = (
            (get_match_length(i, j), -i, -j)
            for i in range(len(item))
            for j in range(len(text))
        )
        length, i, j = map(abs, max(matches, default=(0, 0, 0)))
        if length < min_match:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def kneser_ney(trigrams, vocabulary_size):
    """Return the textbook recursive Kneser-Ney probability function for `(u, v, w)` trigrams."""
    counts = {3: Counter(trigrams)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for order, ngrams in counts.items():
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]].append(count)
        n, discounts[order] = Counter(ngrams.values()), [0, 0.5, 1, 1.5]
        if n[1] * n[2] * n[3] * n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else discounts[order]
            )

    def probability(ngram):
        if not ngram:
            return 1 / vocabulary_size
        backoff_prob = probability(ngram[1:])
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not context_counts:
            return backoff_prob
        ngram_count = counts[len(ngram)][ngram]
        discount_mass = sum(discount[min(count, 3)] for count in context_counts)
        return (
            ngram_count - discount[min(ngram_count, 3)] + discount_mass * backoff_prob
        ) / sum(context_counts)

    return probability


def nearest(vectors, query_ids, k=10):
    """Return exact k-NN `(query_id, rank, vec_id, distance)` rows for valid `{vec_id: vector}`."""
    valid = {
        vec_id: np.array(vector, float)
        for vec_id, vector in vectors.items()
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    rows = []
    for query_id in set(query_ids) & set(valid):
        candidates = [
            vec_id
            for vec_id in valid
            if vec_id != query_id and len(valid[vec_id]) == len(valid[query_id])
        ]
        ranked = sorted(
            (math.dist(valid[query_id], valid[vec_id]), vec_id) for vec_id in candidates
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows
