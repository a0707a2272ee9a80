"""Synthetic near-duplicate documents and a brute-force reference implementation for grouping them."""

from collections import Counter
from itertools import combinations

from tests.llm.corpora import apply_random_edits, edge_case_rows, generate_text


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, min_percent=80, width=5):
    """Return ``(doc_id, n_shingles, n_links, component_id)`` for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(row[1], width) for row in rows]
    groups = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = (
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    )
    return [
        (rows[n][0], len(shingle_sets[n]), link_counts[n], component_id)
        for n, component_id in enumerate(component_ids)
    ]


def near_duplicate_rows():
    """Return rows with borderline near duplicates, a long chain, prefixes, exact duplicates and a shared passage."""
    passage = generate_text(0, 60)
    chain_words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(size, size), n, n % 7)
        for size in (12, 45, 130, 600)
        for n in range(25)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        generate_text(2, num_words)
        for num_words in (1, 2, 4, 5, 6, 8, 9, 44, 54, 55, 68, 84, 104, 130)
    ]
    texts += [f"{generate_text(n + 10, n)} {passage}" for n in range(0, 60, 2)]
    texts += [generate_text(3, 50)] * 40 + [
        generate_text(3, 50).upper().replace(" ", "\n\t"),
        "É b",
        "é b",
        "é B",
        generate_text(800, 75),
    ]
    return [
        (7919 * n % 1009, text, "en", "web") for n, text in enumerate(texts)
    ] + edge_case_rows()
