"""Basket analysis checked against brute-force computations over the same baskets."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from salesmart.jobs import context
from salesmart.plans import baskets


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return context.fact(spark, sf001)


@pytest.fixture(scope="module")
def order_baskets(fact):
    rows = baskets.baskets(fact).collect()
    return [frozenset(r["items"]) for r in rows]


def _counts(sets, min_count):
    """Apriori by brute force: support counts of every frequent set."""
    frequent, level = {}, {frozenset([i]) for s in sets for i in s}
    while level:
        counts = {c: sum(1 for s in sets if c <= s) for c in level}
        kept = {c: n for c, n in counts.items() if n >= min_count}
        frequent.update(kept)
        keys = list(kept)
        level = {a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1}
        level = {c for c in level if all(frozenset(x) in kept for x in combinations(c, len(c) - 1))}
    return frequent


def test_frequent_itemsets_match_brute_force(fact, order_baskets):
    n = len(order_baskets)
    expected = _counts(order_baskets, int(np.ceil(0.01 * n)))
    got = {frozenset(r["items"]): r for r in baskets.frequent_itemsets(fact).collect()}
    assert set(got) == set(expected)
    for items, row in got.items():
        assert row["orders"] == expected[items]
        assert row["item_count"] == len(items)
        assert row["items"] == sorted(items)
        assert row["support"] == pytest.approx(expected[items] / n)


def test_association_rules_match_brute_force(fact, order_baskets):
    n = len(order_baskets)
    freq = _counts(order_baskets, int(np.ceil(0.01 * n)))
    expected = {}
    for s, count in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            conf = count / freq[a]
            if conf >= 0.2:
                expected[(tuple(sorted(a)), c)] = (count / n, conf, conf / (freq[frozenset([c])] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in baskets.association_rules(fact).collect()}
    assert set(got) == set(expected)
    for key, values in got.items():
        assert values == pytest.approx(expected[key])


def _pair_weights(order_baskets):
    weights = defaultdict(int)
    for s in order_baskets:
        for a, b in combinations(sorted(s), 2):
            weights[(a, b)] += 1
    return weights


def test_components_match_union_find(fact, order_baskets):
    n = len(order_baskets)
    nodes = sorted({t for s in order_baskets for t in s})
    parent = {t: t for t in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), w in _pair_weights(order_baskets).items():
        if w >= 0.005 * n:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for t in nodes:
        groups[find(t)].append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r["type_id"]: (r["component"], r["component_size"])
           for r in baskets.co_purchase_components(fact).collect()}
    assert got == expected


def test_rank_matches_dense_power_iteration(fact, order_baskets):
    nodes = sorted({t for s in order_baskets for t in s})
    index = {t: i for i, t in enumerate(nodes)}
    k = len(nodes)
    w = np.zeros((k, k))
    for (a, b), c in _pair_weights(order_baskets).items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    p = np.where(w.sum(1, keepdims=True) > 0, w / np.maximum(w.sum(1, keepdims=True), 1e-300), 1.0 / k)
    r = np.full(k, 1.0 / k)
    for _ in range(2000):
        r = 0.15 / k + 0.85 * r @ p
    got = {row["type_id"]: row for row in baskets.co_purchase_rank(fact).collect()}
    assert sum(row["score"] for row in got.values()) == pytest.approx(1.0)
    for t, i in index.items():
        assert got[t]["score"] == pytest.approx(r[i], rel=1e-8)
        assert got[t]["score_rank"] == 1 + sum(1 for x in r if x > r[i] * (1 + 1e-12))
