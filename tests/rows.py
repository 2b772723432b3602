"""Small hand-built feed rows for tests."""

from __future__ import annotations

import datetime as dt

from pricelake.schemas import FEED_ITEMS

T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def feed_row(seq, store="coop", name="Mjölk", price="10.00", observed_at=None, **fields):
    row = {f.name: None for f in FEED_ITEMS.fields}
    row.update(
        store=store, run_id=f"{store}-2026w27", seq=seq, name=name, price=price,
        observed_at=observed_at or T0 + dt.timedelta(minutes=seq), category="Mejeri", subcategory="Mjölk",
        product_id=fields.pop("product_id", f"sku-{store}"), currency="SEK", availability="true",
    )
    row.update(fields)
    return row


def feed_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in FEED_ITEMS.fields) for r in rows], FEED_ITEMS)
