"""Association rules, the catalog and traced cancellations against plain readings of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketry.operators import products
from basketry.plans import products as product_plans
from basketry.plans.common import ledger
from basketry.sources.lines import LINE_SCHEMA

DAY = dt.datetime(2023, 1, 1)


def line(invoice="1", code="1A", quantity=1, at=DAY, price=1.0, customer=7, name="mug"):
    return (invoice, code, name, quantity, at, price, customer, "UK")


def expected_rules(baskets, support, confidence):
    count = Counter(frozenset(c) for b in baskets for n in range(1, len(b) + 1) for c in combinations(b, n))
    total, found = len(baskets), {}
    for items, n in count.items():
        for c in items if len(items) > 1 else ():
            rest = items - {c}
            if 100 * n >= support * total and 100 * n >= confidence * count[rest]:
                found[tuple(sorted(rest)), c] = (n, n / total, n / count[rest], n / count[rest] * total / count[frozenset([c])])
    return found


@pytest.mark.parametrize("total,support", [(100, 7), (60, 5), (3, 1)])
def test_rules_equal_counted_subsets(spark, total, support):
    random.seed(total)
    codes = ["1", "1a", "1A", "2 ", "2", "3"]
    baskets = [set(random.sample(codes, random.choice([1, 2, 3, 4]))) for _ in range(total)]
    rows = [line(str(i), c) for i, b in enumerate(baskets) for c in [*b, *b, "SHIP"]] + [line("charges", "ADJ")]
    found = products.association_rules(spark.createDataFrame(rows, LINE_SCHEMA), support, 50).collect()
    expected = expected_rules(baskets, support, 50)
    assert len(found) == len(expected)
    assert {(tuple(r.Antecedent), r.Consequent): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def test_rules_of_no_lines(spark):
    assert products.association_rules(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


def test_catalog_ties(spark):
    rows = [line(name="b", price=2.0), line(name="a", price=3.0), line(name="", price=0.0), line(name=None, price=float("nan")),
            line(name="c", quantity=-1), line(code="1a", name=None, price=None, at=dt.datetime(2022, 1, 1)), line(code="SHIP")]
    found = products.catalog(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("StockCode").collect()
    assert [tuple(r) for r in found] == [("1A", "a", 3.0, DAY, DAY, 4), ("1a", None, None, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1), 1)]


def test_cancellations_equal_search_of_purchases(spark, odd_dir):
    lines = ledger(spark, odd_dir)
    units = defaultdict(int)
    for r in lines.filter("CustomerID is not null and Quantity <> 0").collect():
        units[r.CustomerID, r.StockCode, r.Quantity < 0, r.InvoiceDate] += r.Quantity
    left = defaultdict(dict)
    for (customer, code, negative, at), n in units.items():
        if not negative:
            left[customer, code][at] = n
    expected = {}
    for (customer, code, _, at), n in sorted((k, -n) for k, n in units.items() if k[2]):
        own = left[customer, code]
        for bought in sorted((b for b in own if b <= at and own[b]), reverse=True):
            if taken := min(n, own[bought]):
                expected[customer, code, at, bought] = taken
                own[bought] -= taken
                n -= taken
        if n:
            expected[customer, code, at, None] = n
    found = product_plans.trace_cancellations(spark, odd_dir).collect()
    assert len(found) == len(expected) > 100
    assert {tuple(r)[:4]: r.Units for r in found} == expected


def test_frequent_sets_of_many_baskets(spark):
    random.seed(5)
    codes = [str(i) for i in range(12)]
    held = [sorted(set(random.choices(codes, range(1, 13), k=6))) for _ in range(3000)]
    found = spark.createDataFrame([(b,) for b in held], "items array<string>").repartition(3)
    count = Counter(c for b in held for n in range(1, len(b) + 1) for c in combinations(b, n))
    sets = products.frequent_sets(found, 3000, 2)
    often = {c: n for c, n in count.items() if n >= 60}
    assert {tuple(r["items"]): r["Baskets"] for r in sets.collect()} == often
    assert max(map(len, often)) > 3
