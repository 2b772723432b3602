"""A row-by-row model of the offer load, the independent check for the Spark plan.

Items are applied one offer at a time in (observed_at, seq) order after the
stored offer, exactly as the rules read; no Spark is involved beyond reading
the inputs.
"""

from __future__ import annotations

from collections import defaultdict


def model_load(catalog_rows, items):
    """Returns ({offer key: (price, last_seq)}, {seq: history tuple}) for offers receiving fresh items."""
    sm = {r.name: r.supermarket_id for r in catalog_rows["supermarkets"]}
    roots, children = {}, {}
    for r in sorted(catalog_rows["categories"], key=lambda r: r.category_id):
        if r.parent_category_id is None:
            roots.setdefault(r.name, r.category_id)
        else:
            children.setdefault((r.name, r.parent_category_id), r.category_id)
    prods = {}
    for r in sorted(catalog_rows["products"], key=lambda r: r.product_id):
        prods.setdefault((r.name, r.category_id), r.product_id)
    status = {r.availability_status_id: r.name for r in catalog_rows["availability_statuses"]}
    offers = {}
    for r in sorted(catalog_rows["store_products"], key=lambda r: r.store_product_id):
        key = (r.supermarket_id, r.product_id, r.external_store_sku)
        offers.setdefault(key, dict(
            values=(r.price, r.unit_price, status.get(r.availability_status_id)),
            last=(r.last_seen_at, r.last_seq), last_seq=r.last_seq, id=r.store_product_id,
        ))

    def category(c, s):
        if s is None:
            return None
        if c is None:
            return roots.get(s, ("root", s))
        root = roots.get(c, ("root", c))
        return children.get((s, root), ("child", s, root))

    by_offer = defaultdict(list)
    for it in items:
        store = sm.get(it.store, ("store", it.store))
        cat = category(it.category, it.subcategory)
        product = prods.get((it.name, cat), ("product", it.name, cat))
        by_offer[(store, product, it.sku)].append(it)
    final, history = {}, {}
    for key, its in by_offer.items():
        stored = offers.get(key)
        limit = stored["last_seq"] if stored else None
        fresh = sorted((i for i in its if limit is None or i.seq > limit), key=lambda i: (i.observed_at, i.seq))
        prev = stored["values"] if stored else None
        for i in fresh:
            cur = (i.price, i.unit_price, i.availability)
            if prev is not None and cur != prev:
                history[i.seq] = (*prev, i.observed_at)
            prev = cur
        if fresh:
            win = max(fresh, key=lambda i: (i.observed_at, i.seq))
            stored_wins = stored and stored["last"][0] is not None and stored["last"] > (win.observed_at, win.seq)
            price = stored["values"][0] if stored_wins else win.price
            seqs = [i.seq for i in fresh] + ([limit] if limit is not None else [])
            final[stored["id"] if stored else key] = (price, max(seqs))
    return final, history
