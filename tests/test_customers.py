"""People kept twice, future value and offers; all names and orders built here are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from strata import jobs
from strata.functions import match_key
from strata.operators.graph import connected_components


def _groups(links: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(1000, 1300)] + [(2000, 2000 + i) for i in range(1, 200)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == _groups(links) and len(found) == len(_groups(links))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_customer_master_holds_every_customer_once(spark, sf_small):
    rows = jobs.customer_master(spark, sf_small).collect()
    ids = [i for r in rows for i in r["customer_ids"]]
    known = {r[0] for r in jobs.silver_customers(spark, sf_small).select("cst_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == known and all(r["person_id"] == r["customer_ids"][0] for r in rows)


def _top(rows, value, n):
    return [r["cst_id"] for r in sorted(rows, key=value)[:n]]


def test_lifetime_value_finds_the_best_customers_of_the_next_year(spark, sf_medium):
    sales = jobs.silver_sales(spark, sf_medium)
    rows = jobs.customer_lifetime_value(spark, sf_medium, date(2024, 1, 1)).collect()
    later = {r[0]: r[1] for r in sales.where("sls_order_dt >= '2024-01-01'").groupBy("sls_cust_id").agg(F.sum("sls_sales")).collect()}
    tenth = len(rows) // 10
    revenue = lambda ids: sum(later.get(i) or 0 for i in ids)
    assert revenue(_top(rows, lambda r: r["value_rank"], tenth)) >= 0.8 * revenue(_top(rows, lambda r: -r["past_revenue"], tenth))
    last_year = sales.where("sls_order_dt BETWEEN '2023-01-01' AND '2023-12-31'").agg(F.sum("sls_sales")).first()[0]
    assert last_year / 2 <= sum(r["expected_revenue"] for r in rows) <= 2 * last_year
    values = sorted((r["expected_revenue"] for r in rows), reverse=True)
    assert all(r["value_rank"] == values.index(r["expected_revenue"]) + 1 and r["expected_revenue"] >= 0 for r in rows[:300])
    known = defaultdict(set)
    for r in rows:
        if r["orders"] == 1:
            known[r["first_order_date"], r["past_revenue"]].add(r["expected_revenue"])
    assert all(len(values) == 1 for values in known.values())


def test_recommendations_foresee_later_purchases(spark, sf_medium):
    day = date(2024, 7, 1)
    rows = jobs.recommend_products(spark, sf_medium, day).collect()
    lines = jobs.silver_sales(spark, sf_medium).where("sls_prd_key IS NOT NULL AND sls_cust_id IS NOT NULL").select("sls_cust_id", match_key("sls_prd_key"), "sls_order_dt").collect()
    current = {r[0] for r in jobs.silver_products(spark, sf_medium).where("prd_end_dt IS NULL AND prd_key IS NOT NULL").select(match_key("prd_key")).collect()}
    known = {r[0] for r in jobs.silver_customers(spark, sf_medium).select("cst_id").collect()}
    had, later, sold = defaultdict(set), defaultdict(set), Counter()
    for customer, product, ordered in lines:
        if ordered is None or ordered < day:
            had[customer].add(product)
            sold[product] += product in current
    for customer, product, ordered in lines:
        if ordered and ordered >= day and product not in had.get(customer, ()):
            later[customer].add(product)
    offers = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        offers[r["cst_id"]].append((r["rank"], r["product_number"], r["score"]))
    sold = +sold
    assert set(offers) == {c for c in had if c in known and len(sold.keys() - had[c])}
    hits = usual = 0
    best = [product for product, _ in sorted(sold.items(), key=lambda item: (-item[1], item[0]))]
    for customer, offered in offers.items():
        names = {product for _, product, _ in offered}
        assert [rank for rank, _, _ in offered] == list(range(1, min(10, len(sold.keys() - had[customer])) + 1))
        assert len(names) == len(offered) and names <= sold.keys() - had[customer]
        assert [s for _, _, s in offered] == sorted((s for _, _, s in offered), reverse=True)
        hits += len(names & later[customer])
        usual += len(set([p for p in best if p not in had[customer]][:10]) & later[customer])
    assert hits >= 0.8 * usual > 0
