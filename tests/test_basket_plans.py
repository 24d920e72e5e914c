"""Backtested recommendations and menu trimming against plain computations over all baskets."""

from collections import defaultdict
from datetime import timedelta

import pytest

from salesmart.jobs import baskets as jobs
from salesmart.jobs import context
from salesmart.plans import baskets


@pytest.fixture(scope="module")
def sold(spark, odd_dir):
    """Date and set of types of every order with a basket."""
    found = defaultdict(lambda: [None, set()])
    for r in context.fact(spark, odd_dir).where("type_id IS NOT NULL").select("order_id", "order_date", "type_id").collect():
        found[r.order_id][0] = r.order_date
        found[r.order_id][1].add(r.type_id)
    return found


def test_menu_trim_takes_the_least_harmful_type(spark, odd_dir, sold):
    served = [items for _, items in sold.values()]
    total, expected, left = len(served), [], sorted(set().union(*served))
    while left:
        lost, dropped = min((sum(t in items for items in served), t) for t in left)
        served = [items for items in served if dropped not in items]
        left.remove(dropped)
        expected.append((len(expected) + 1, dropped, lost, len(served) / total))
    assert [tuple(r) for r in jobs.menu_trim(spark, odd_dir).orderBy("step").collect()] == expected
    assert baskets.menu_trim(context.fact(spark, odd_dir).limit(0)).count() == 0


def test_ranks_of_hidden_types(spark, odd_dir, sold):
    dated = {o: (day, items) for o, (day, items) in sold.items() if day}
    days = context.fact(spark, odd_dir).agg({"order_date": "max"}).first()[0] - timedelta(days=28)
    past = [items for day, items in dated.values() if day <= days]
    types = sorted(set().union(*past))
    holding = {t: sum(t in items for items in past) for t in types}
    both = {(a, b): sum(a in items and b in items for items in past) for a in types for b in types if a != b}
    expected = {}
    for order, (day, items) in dated.items():
        for hidden in items if day > days and len(items) > 1 else ():
            live = items - {hidden}
            scores = {c: max((both.get((b, c), 0) / holding[b] for b in live if b in holding), default=0) for c in types if c not in live}
            place = lambda ranked: ranked.index(hidden) + 1 if hidden in ranked else None
            expected[order, hidden] = (place(sorted((c for c in scores if scores[c]), key=lambda c: (-scores[c], c))),
                                       place(sorted(scores, key=lambda c: (-holding[c], c))))
    ranks = jobs.addon_recommendations_accuracy(spark, odd_dir)
    assert {(r[0], r[1]): (r[2], r[3]) for r in ranks.collect()} == expected and expected
    rates = baskets.hit_rates(ranks).first()
    assert rates["recommended"] == pytest.approx(sum((r or 99) <= 3 for r, _ in expected.values()) / len(expected))
