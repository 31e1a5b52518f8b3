"""Basket analysis against brute-force counts over small made-up baskets."""

import itertools
import math
import random

import pytest

from ledgerstar.operators import baskets as module
from ledgerstar.operators.baskets import (association_rules, frequent_item_sets, min_count,
                                          pair_affinity)


@pytest.fixture(scope="module")
def baskets():
    rnd = random.Random(7)
    out = []
    for b in range(300):
        size = rnd.choice([1, 1, 2, 3, 4, 6])
        items = set(rnd.choices(range(1, 13), weights=[30, 20, 15, 10, 8, 6, 4, 3, 2, 1, 1, 1],
                                k=size))
        out.append(sorted(items))
    return out


@pytest.fixture(scope="module")
def items_df(spark, baskets):
    rows = [(b, i) for b, items in enumerate(baskets) for i in items] + [(0, items[0])
                                                                         for items in baskets[:1]]
    return spark.createDataFrame(rows, "basket long, item long").distinct()


def support(baskets, s):
    return sum(1 for b in baskets if set(s) <= set(b))


def test_frequent_sets_are_exact(baskets, items_df):
    s = 0.05
    need = min_count(s, len(baskets))
    got = {tuple(r["items"]): r.support_count for r in frequent_item_sets(items_df, s).collect()}
    universe = sorted({i for b in baskets for i in b})
    want = {}
    for k in range(1, 7):
        for combo in itertools.combinations(universe, k):
            c = support(baskets, combo)
            if c >= need:
                want[combo] = c
    assert got == want


def test_rules_match_definition(baskets, items_df):
    s, c = 0.03, 0.3
    n = len(baskets)
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in association_rules(items_df, s, c).collect()}
    need = math.ceil(s * n)
    universe = sorted({i for b in baskets for i in b})
    want = {}
    for k in range(2, 6):
        for combo in itertools.combinations(universe, k):
            sup = support(baskets, combo)
            if sup < need:
                continue
            for y in combo:
                ante = tuple(x for x in combo if x != y)
                conf = sup / support(baskets, ante)
                if conf >= c:
                    want[(ante, y)] = (sup, conf, conf * n / support(baskets, (y,)))
    assert set(got) == set(want)
    for key, (sup, conf, lift) in want.items():
        assert got[key][0] == sup
        assert got[key][1] == pytest.approx(conf)
        assert got[key][2] == pytest.approx(lift)


def test_pair_affinity(baskets, items_df):
    got = {(r.product_a, r.product_b): r for r in pair_affinity(items_df, 10).collect()}
    n = len(baskets)
    universe = sorted({i for b in baskets for i in b})
    for a, b in itertools.combinations(universe, 2):
        sup = support(baskets, (a, b))
        if sup >= 10:
            r = got.pop((a, b))
            na, nb = support(baskets, (a,)), support(baskets, (b,))
            assert r.support == sup
            assert r.confidence_ab == pytest.approx(sup / na)
            assert r.confidence_ba == pytest.approx(sup / nb)
            assert r.lift == pytest.approx(sup * n / (na * nb))
    assert not got


def _pairs_only(spark):
    """Baskets with a frequent pair but no three items that are often bought together."""
    rows = [(b, i) for b in range(40) for i in ((1, 2) if b % 2 else (1, 3 + b))]
    return spark.createDataFrame(rows, "basket long, item long")


def test_sets_of_one_and_two_grow_no_trees(spark, monkeypatch):
    monkeypatch.setattr(module, "FPGrowth", None)
    got = {tuple(r["items"]): r.support_count for r in frequent_item_sets(_pairs_only(spark), 0.1).collect()}
    assert got == {(1,): 40, (2,): 20, (1, 2): 20}


def test_rules_of_pairs_grow_no_trees(spark, monkeypatch):
    monkeypatch.setattr(module, "FPGrowth", None)
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in association_rules(_pairs_only(spark), 0.1, 0.4).collect()}
    assert got == {((1,), 2): (20, 0.5, 1.0), ((2,), 1): (20, 1.0, 1.0)}
