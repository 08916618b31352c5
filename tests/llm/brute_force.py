"""Brute-force reference implementations of the LLM data operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_words(texts, window_size):
    """Yield each text's words, dropping any covered by a window seen earlier in corpus order."""
    seen = set()
    for tokens in map(words, texts):
        removed = set()
        for start in range(len(tokens) - window_size + 1):
            passage = " ".join(tokens[start : start + window_size])
            if passage in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        yield [word for i, word in enumerate(tokens) if i not in removed]


def certain_secrets(text):
    text, key_pattern = text or "", "password|passwd|secret|token|api_?key"
    assignments = re.finditer(
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def license_findings(text, templates, phrases, threshold_pct, stride):
    findings, tokens = set(), license_words(text)
    for label, phrase in phrases:
        phrase = license_words(phrase)
        offsets = (
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        )
        findings |= {(offset, label, 1.0, True) for offset in offsets}
    bigrams = list(pairwise(tokens))
    blocks = {
        i: set(bigrams[i : i + 2 * stride]) for i in range(0, len(bigrams), stride)
    }
    for label, template in templates:
        template_bigrams = set(pairwise(license_words(template)))
        for offset, block in blocks.items():
            if 100 * len(block & template_bigrams) >= threshold_pct * len(
                template_bigrams
            ):
                findings.add(
                    (
                        offset,
                        label,
                        len(block & template_bigrams) / len(template_bigrams),
                        False,
                    )
                )
    return sorted(findings)


def mix_targets(sizes, weights, share=1, max_epochs=3):
    targets, budget = {}, Fraction(share) * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        total_weight = sum(weights[source] for source in unallocated) or 1
        quotas = {
            source: budget * weights[source] / total_weight for source in unallocated
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if quotas[s] > max_epochs * sizes[s]
        }
        targets |= capped or quotas
        budget -= sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def shingles(text, length=5):
    tokens = words((text or "").translate(LOWER))
    starts = range(max(len(tokens) - length + 1, 1) if tokens else 0)
    return {" ".join(tokens[start : start + length]) for start in starts}


def least_reachable(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_duplicate_representatives(texts, threshold_pct):
    """Return, for each text, the lowest index in its connected component of near-duplicates."""
    sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = set(map(tuple, inverted_index.values()))
    edges = [
        (a, b)
        for a, b in {pair for group in groups for pair in combinations(group, 2)}
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return least_reachable(len(texts), edges)


def cosine_similar_pairs(vectors, threshold):
    unit_vectors = np.array(vectors, float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()


def generalised_jaccard(left, right):
    a, b = (Counter(words((text or "").translate(LOWER))) for text in (left, right))
    return (a & b).total() / (a | b).total() if a or b else 1.0


def pack_by_sum_of_squares(sizes, capacity):
    """Yield the gap (remaining bin capacity) chosen for each item by exhaustive search."""
    gaps = []

    def score_placement(gap, size):
        gap_counts = Counter(gaps) - Counter([gap]) + Counter([gap - size])
        return sum(count**2 for remaining, count in gap_counts.items() if remaining)

    for size in sizes:
        candidates = [gap for gap in gaps if gap >= size] or [capacity]
        gap = min(candidates, key=lambda gap: (score_placement(gap, size), gap))
        gaps = list((Counter(gaps) - Counter([gap]) + Counter([gap - size])).elements())
        yield gap


def unigram_scores(text, pieces, fallback):
    """Return the Viterbi token count and the marginal log-likelihood over all segmentations."""
    data = (" " + text).encode() if text else b""
    scores = {bytes([byte]): fallback for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    best_scores = [0.0]
    token_counts = [0]
    forward = [0.0]
    for end in range(1, len(data) + 1):
        edges = [
            (i, scores.get(data[i:end], -math.inf))
            for i in range(max(end - 64, 0), end)
        ]
        start, score = max(edges, key=lambda edge: best_scores[edge[0]] + edge[1])
        best_scores.append(best_scores[start] + score)
        token_counts.append(token_counts[start] + 1)
        forward.append(
            np.logaddexp.reduce([forward[start] + score for start, score in edges])
        )
    return token_counts[-1], forward[-1]
