"""A hot district and a hot phone holding a third of all rows."""

from pyspark.sql import functions as F

from brokerscope.operators import reports
from brokerscope.operators.components import phone_components
from tests.helpers import union_find_components


def _rows(spark, n=30_000):
    # Made-up listings: a third share one district and one agency phone.
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.when(hot, F.lit("Hot")).otherwise(F.concat(F.lit("D"), (F.col("id") % 50).cast("string"))).alias("district_ten"),
        F.when(hot, F.lit("0900000000")).otherwise(F.format_string("09%08d", F.col("id") % 997)).alias("contact_mobile_phone"),
        F.when(hot, F.lit("Agency")).otherwise(F.concat(F.lit("U"), (F.col("id") % 1999).cast("string"))).alias("contact"),
    )


def test_hot_group_counts_and_plan(spark):
    df = _rows(spark).repartition(8)
    got = {r.district_ten: r.sl for r in reports.count_brokers(df, ["district_ten"]).collect()}
    want = {}
    for r in df.select("district_ten", "contact_mobile_phone").distinct().collect():
        want[r.district_ten] = want.get(r.district_ten, 0) + 1
    assert got == want and got["Hot"] == 1
    plan = reports.count_brokers(df, ["district_ten"])._jdf.queryExecution().executedPlan().toString()
    # The first shuffle is keyed by (district, phone) after a map-side aggregate.
    assert "hashpartitioning(district_ten#" in plan and "contact_mobile_phone" in plan.split("Exchange hashpartitioning")[-1]


def test_hot_phone_components(spark):
    df = _rows(spark, 6_000)
    got = {r.phone: (r.component, r.phones) for r in phone_components(df).collect()}
    pairs = [(r[0], r[1]) for r in df.select("contact_mobile_phone", "contact").collect()]
    assert got == union_find_components(pairs)
