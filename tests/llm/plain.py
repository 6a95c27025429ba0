"""Naive reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = [word.encode().lower() for word in words(text)]
    n_shingles = min(len(tokens), max(1, len(tokens) - width + 1))
    return frozenset(b" ".join(tokens[i : i + width]) for i in range(n_shingles))


def links(docs: list[tuple], width: int, percent: int) -> dict[tuple[int, int], float]:
    sets = sorted(
        ((doc_id, shingles(text, width)) for doc_id, text in docs), key=lambda d: d[0]
    )
    return {
        (low, high): overlap / (len(a) + len(b) - overlap)
        for (low, a), (high, b) in combinations(sets, 2)
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b), 1)
        and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    }


def components(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` for each document."""
    labels = {doc_id: doc_id for doc_id, _ in docs}
    pairs = links(docs, width, percent)
    while unmerged_pairs := [
        pair for pair in pairs if labels[pair[0]] != labels[pair[1]]
    ]:
        for low, high in unmerged_pairs:
            labels[low] = labels[high] = min(labels[low], labels[high])
    return [
        (doc_id, len(shingles(text, width)), labels[doc_id]) for doc_id, text in docs
    ]


def repeats(
    docs: list[tuple], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings and return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removal_mask[i : i + length] = b"x" * length
            seen.add(data[i : i + length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], remaining
    return result


def quality_signals(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def compute_mixture_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate all words by weight, redistributing the excess until no source exceeds its cap."""
    capped: dict = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            s: Fraction(budget * weights[s], total_weight or 1)
            for s in sizes
            if s not in capped
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return {
                source: float(target) for source, target in (shares | capped).items()
            }
        capped |= over_cap


def allocate_seats_sainte_lague(votes: dict, n_seats: int, max_seats: dict) -> list:
    """Return the winner of each seat in allocation order. Ties go to the party listed first."""
    seats_won, winners = Counter(), []
    for _ in range(n_seats):
        eligible = [
            party
            for party in votes
            if votes[party] and seats_won[party] < max_seats[party]
        ]
        winners.append(
            max(eligible, key=lambda party: votes[party] / (2 * seats_won[party] + 1))
        )
        seats_won[winners[-1]] += 1
    return winners
