"""Weekly prices, shopping lists, nutrients and feed health against plain models over whole tables."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from pricelake import jobs
from pricelake.operators.clean import clean_items
from pricelake.operators.maintenance import nutrition_facts
from pricelake.plans.price_levels import price_index_per_store_week
from pricelake.schemas import ITEM_TEXT_FIELDS
from pricelake.sources.tables import feed_items, load_catalog
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.01"])
WEEK = dt.timedelta(days=7)


def week_of(time):
    return (time - dt.timedelta(days=time.weekday())).date()


@pytest.fixture
def tables(spark, folder):
    catalog = load_catalog(spark, os.path.join(data_root(), folder))
    return {name: df.collect() for name, df in catalog.tables().items()}


def weekly_by_hand(tables):
    """(store, week, product, price) of every offer in every week of its presence."""
    stores = {r.supermarket_id: r.name for r in tables["supermarkets"]}
    products = {r.product_id for r in tables["products"]}
    changes = defaultdict(list)
    for h in tables["product_availability_history"]:
        changes[h.store_product_id].append((h.recorded_at, h.history_id, h.price))
    for o in tables["store_products"]:
        if o.supermarket_id not in stores or o.product_id not in products or None in (o.first_seen_at, o.last_seen_at):
            continue
        week = week_of(o.first_seen_at)
        while week <= week_of(o.last_seen_at):
            end = dt.datetime.combine(week + WEEK, dt.time())
            later = min(((t, i, p) for t, i, p in changes[o.store_product_id] if t > end), key=lambda c: c[:2], default=(0, 0, o.price))
            yield stores[o.supermarket_id], week, o.product_id, later[2]
            week += WEEK


@FOLDERS
def test_price_index(spark, folder, tables):
    weeks, prices = defaultdict(set), {}
    for store, week, product, price in weekly_by_hand(tables):
        weeks[store].add(week)
        if price is not None and price > 0:
            prices[store, product, week] = min(price, prices.get((store, product, week), price))
    want = {}
    for store, seen in weeks.items():
        every = [min(seen) + i * WEEK for i in range((max(seen) - min(seen)).days // 7 + 1)]
        basket = {p for s, p, _ in prices if s == store and all((s, p, w) in prices for w in every)}
        costs = [sum(prices[store, p, w] for p in basket) for w in every]
        want |= {(store, w): (len(basket), c, round(float(100 * c / costs[0]), 6)) for w, c in zip(every, costs, strict=True) if basket}
    got = {tuple(r[:2]): (r[2], r[3], round(r[4], 6)) for r in jobs.price_index_per_store_week(spark, os.path.join(data_root(), folder)).collect()}
    assert want and got == want


@FOLDERS
def test_price_quantiles(spark, folder, tables):
    names, category = {r.category_id: r.name for r in tables["categories"]}, {r.product_id: r.category_id for r in tables["products"]}
    prices = defaultdict(list)
    for store, week, product, price in weekly_by_hand(tables):
        if price is not None and category[product] in names:
            prices[store, category[product], names[category[product]], week].append(price)
    rank = lambda p, tenths: sorted(p)[-(-tenths * len(p) // 10) - 1]
    want = {key: (len(p), rank(p, 5), rank(p, 9)) for key, p in prices.items()}
    got = jobs.price_quantiles_by_store_week(spark, os.path.join(data_root(), folder)).collect()
    assert want and {tuple(r[:4]): tuple(r[4:]) for r in got} == want


@FOLDERS
def test_shopping_list(spark, folder, tables):
    wanted = {"MJÖLK": 3, "yoghurt": 2, "nothing like this": 1, "fisk": 1}
    products = {r.product_id: r.name for r in tables["products"]}
    want = {}
    for store in tables["supermarkets"]:
        lines = {}
        for keyword, quantity in wanted.items():
            found = [
                (o.price, products[o.product_id].encode(), o.external_store_sku is None, o.external_store_sku or "")
                for o in tables["store_products"]
                if o.supermarket_id == store.supermarket_id and (o.price or 0) > 0 and keyword.lower() in products.get(o.product_id, "").lower()
            ]
            best = min(found, default=None)
            lines[keyword] = (quantity, best[1].decode(), best[0], quantity * best[0]) if best else (quantity, None, None, None)
        for part in (wanted, {k: n for k, n in wanted.items() if k != "nothing like this"}):
            costs = [lines[k][3] for k in part]
            want |= {(len(part), store.name, k): (*lines[k], None if None in costs else sum(costs)) for k in part}
    got = {}
    for part in (wanted, {k: n for k, n in wanted.items() if k != "nothing like this"}):
        rows = jobs.shopping_list_costs(spark, os.path.join(data_root(), folder), part).collect()
        got |= {(len(part), r.store_name, r.keyword): tuple(r[2:]) for r in rows}
    assert got == want


@FOLDERS
def test_nutrient_for_money(spark, folder, tables):
    catalog = load_catalog(spark, os.path.join(data_root(), folder))
    sizes = {"kilogram": 1000, "liter": 1000, "centiliter": 10, "gram": 1, "milliliter": 1}
    units = {r.unit_id: sizes[r.name] for r in tables["units"] if r.name in sizes}
    stores, products = ({r[0]: r.name for r in tables[t]} for t in ("supermarkets", "products"))
    first = {}
    for f in nutrition_facts(catalog).orderBy("position").collect():
        if (f.nutrient or "").strip().lower() == "protein":
            first.setdefault(f.store_product_id, f.amount)
    want = {}
    for o in tables["store_products"]:
        number = re.match(r"\d+([.,]\d+)?", first.get(o.store_product_id) or "")
        if number and (o.unit_price or 0) > 0 and o.unit_id in units and o.supermarket_id in stores and o.product_id in products:
            amount = float(number[0].replace(",", "."))
            want[o.store_product_id] = (amount, amount * units[o.unit_id] / 100 / float(o.unit_price))
    got = jobs.nutrient_for_money(spark, os.path.join(data_root(), folder)).collect()
    assert want and {r.store_product_id: (r.amount, pytest.approx(r.per_krona)) for r in got} == want


def health_by_hand(feed):
    cleaned = {r.seq: r for r in clean_items(feed).collect()}
    typed = {"price": "price", "unit_price": "unit_price", "unit_quantity": "unit_quantity", "currency": "currency_code"}
    runs = defaultdict(lambda: defaultdict(list))
    for r in {r.seq: r for r in feed.collect()}.values():
        for field in ITEM_TEXT_FIELDS:
            text = r[field]
            good = cleaned[r.seq][typed[field]] is not None if field in typed else (text or "").strip() not in ("", "null", "[]", "{}")
            runs[r.store, field][r.run_id].append(good)
    for (store, field), by_run in runs.items():
        before = None
        for run, good in sorted(by_run.items()):
            share = sum(good) / len(good)
            yield store, run, field, len(good), sum(good), share, before, before is not None and share < 0.5 * before
            before = share
