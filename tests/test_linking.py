"""Linked and merged products against plain models that walk the rows one by one."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from pricelake.operators.clean import clean_items, validate_items
from pricelake.operators.linking import link_products, merge_report, merge_split_products
from pricelake.schemas import CATALOG_SCHEMAS
from pricelake.sources.tables import feed_items
from tests.conftest import data_root
from tests.rows import feed_frame, feed_row

T = dt.datetime(2026, 7, 1)


def linked_by_hand(items):
    """(product -> items, set of groups), from (name, category, subcategory, store, sku, ean) rows."""
    counts, parent = Counter(), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, category, subcategory, store, sku, ean in items:
        product = ("product", name, category, subcategory)
        counts[product[1:]] += 1
        for mark in (("ean", ean) if ean else None, ("sku", store, sku) if sku else None):
            if mark:
                parent[root(mark)] = root(product)
        root(product)
    groups = defaultdict(set)
    for node in parent:
        if node[0] == "product":
            groups[root(node)].add(node[1:])
    return counts, groups.values()


def check_links(spark, feed):
    accepted = validate_items(clean_items(feed, keep=("ean",))).filter("accepted")
    rows = [tuple(r) for r in accepted.select("name", "category", "subcategory", "store", "sku", "ean").collect()]
    counts, groups = linked_by_hand(rows)
    stores = defaultdict(set)
    for *product, store, _, _ in rows:
        stores[tuple(product)].add(store)
    want = {}
    for group in groups:
        names = Counter()
        for product in group:
            names[product[0]] += counts[product]
        name = min(names, key=lambda n: (-names[n], n.encode()))
        about = (frozenset(group), name, len(group), len(set().union(*(stores[p] for p in group))))
        want |= {product: (counts[product], *about) for product in group}
    got = link_products(feed).collect()
    members = defaultdict(set)
    for r in got:
        members[r.group_id].add((r.name, r.category, r.subcategory))
    found = {tuple(r[:3]): (r.items, frozenset(members[r.group_id]), *r[5:]) for r in got}
    assert len(found) == len(got) and found == want


def test_links_over_shared_codes(spark):
    rows = [
        feed_row(1, name="A", ean="1", product_id="x"), feed_row(2, name="B", ean="1", product_id=None, store="ica"),
        feed_row(3, name="B", ean="", product_id="y", store="ica"), feed_row(4, name="C", ean=None, product_id="y", store="ica"),
        feed_row(5, name="D", ean=None, product_id="y", store="coop"),  # the same SKU in another store links nothing
        feed_row(6, name="A", category=None, ean="2", product_id=None), feed_row(7, name="E", ean=None, product_id=None),
        feed_row(8, name="F", ean=None, product_id=None), feed_row(9, name="", ean="1", product_id=None),
    ]
    rows += [feed_row(100 + i, name=f"N{i}", ean=str(i // 2 + 10), product_id=str((i + 1) // 2)) for i in range(40)]  # one long chain
    check_links(spark, feed_frame(spark, rows + rows[:3]))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_links_of_a_whole_feed(spark, folder):
    check_links(spark, feed_items(spark, os.path.join(data_root(), folder)))


PRODUCTS = [
    (1, "Mjölk 3%", 10, 2), (2, "MJÖLK  3% ", 10, 1), (3, "mjölk 3%", 10, 1), (4, "Mjolk 3%", 10, 0), (5, "Mjölk 3%", 11, 0),
    (6, "Ost", None, 3), (7, " ost", None, 3), (8, "Smör", 10, 1), (9, "Te grönt", 10, 1), (10, "te grönt", 10, 2),
]
# offer, store, product, SKU, first seen, last seen, last seq
OFFERS = [
    (1, 1, 1, "a", 1, 5, 1), (2, 1, 2, "a", 3, 5, 9), (3, 1, 3, "b", 0, 9, 1), (4, 2, 1, None, 4, None, 5), (5, 2, 3, None, 2, None, None),
    (6, 1, 4, "a", 1, 1, 1), (7, 1, 8, "s", 1, 1, 1), (8, 1, 8, "s", 1, 2, 1), (9, 3, 6, "o", 5, 6, 1), (10, 3, 7, "o", None, 7, 1),
    (11, 1, 99, "gone", 1, 1, 1),
]
HISTORY = [(i, offer) for i, offer in enumerate([1, 1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 77])]


def merged_by_hand():
    spelling = lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split())
    groups = defaultdict(list)
    for product, name, category, created in PRODUCTS:
        groups[category, spelling(name)].append((created, name.encode(), product))
    kept = {p: min(group)[2] for group in groups.values() for _, _, p in group}
    absorbed = Counter(k for p, k in kept.items() if p != k)
    low = lambda x: -1 if x is None else x
    winner, first_seen, same = {}, {}, defaultdict(list)
    for offer in OFFERS:
        product = kept.get(offer[2], offer[2])
        same[(offer[1], product, offer[3]) if product in absorbed else offer[0]].append(offer)
    for group in same.values():
        best = max(group, key=lambda o: (low(o[5]), low(o[6])))
        winner |= {o[0]: best[0] for o in group}
        first_seen[best[0]] = min((o[4] for o in group if o[4] is not None), default=None)
    offers = {o[0]: (kept.get(o[2], o[2]), first_seen[o[0]]) for o in OFFERS if winner[o[0]] == o[0]}
    return absorbed, {p for p in kept if kept[p] == p}, offers, sorted((h, winner.get(o, o)) for h, o in HISTORY)
