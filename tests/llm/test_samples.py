from pyspark.sql import functions as F

from pricelake.llm.samples import last_chosen, sample_per_label


def test_share_holds_at_any_size():
    for n in 2_000, 10**6, 2 * 10**9, 10**12, 10**15:
        share = (last_chosen(1500, n) + 2**63 + 1) / 2**64
        assert abs(share * n - 1500) < 1
    assert last_chosen(1500, 1500) == last_chosen(1500, 3) == 2**63 - 1


def test_rare_labels_stay_whole_and_small_shares_are_met(spark):
    rows = spark.range(6_000_000).select("id", F.when(F.col("id") < 20, "rare").otherwise("common").alias("label"))
    found = {r.label: r["count"] for r in sample_per_label(rows, "label", 5, "id").groupBy("label").count().collect()}
    assert 1 <= found["common"] <= 20 and 1 <= found["rare"] <= 12
    assert sample_per_label(rows.filter("id < 20"), "label", 20, "id").count() == 20
