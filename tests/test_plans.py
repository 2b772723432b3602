"""Physical plan shapes that matter at scale, read from ``explain``."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.operators.clean import clean_items
from pricelake.operators.skew import broadcast_if_small
from pricelake.sources.tables import feed_items, load_catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_limited_queries_plan_a_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.search_products(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_text(jobs.get_cheapest(spark, data_dir))


@pytest.mark.parametrize("name", ["clean_items", "run_volume", "coop_items", "axfood_items", "mathem_items",
                                  "price_intervals", "store_overlap", "nutrition_facts"])
def test_no_python_in_the_plan(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_lookup_is_broadcast_only_under_its_size_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).select((F.col("id") % 1000).alias("k"))

    def plan_of(lookup):
        joined = facts.join(broadcast_if_small(lookup, max_rows=100), "k", "left")
        return joined._jdf.queryExecution().analyzed().toString()

    assert "broadcast" in plan_of(small).lower()
    assert "broadcast" not in plan_of(big).lower()


def test_screening_shuffles_no_page_bodies(spark, data_dir):
    plan = plan_text(jobs.screen_captures(spark, data_dir))
    shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (\[.*?\])", plan)
    assert shuffles and not any("body" in columns for columns in shuffles)


def test_cleaning_reads_each_amount_once(spark, data_dir):
    plan = clean_items(feed_items(spark, data_dir), dedup=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[+-]?([0-9]+") == 3
