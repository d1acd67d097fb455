"""The report formulas reproduce a published set of experiment figures.

Arm a: 2,497 base users, 66 buyers, 67 orders worth $131,429 in total; arm b: 2,736 base
users, 49 buyers, 51 orders worth $97,357. From these the funnel shows conversion of
2.64% and 1.79%, the revenue report an AOV of $1,961.63 / $1,908.96 and revenue per user
of $52.63 / $35.58, and the attribution a total gap of -17.05 split into -16.07
(conversion) and -0.98 (order value). The attribution uses orders, not buyers, per user.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from armscope.functions.numeric import percent
from armscope.operators import orders, reports

FIGURES = {"a": (2497, 66, 67, Decimal(131429)), "b": (2736, 49, 51, Decimal(97357))}


def _order_totals(spark):
    rows = []
    for arm, (_, _, orders, revenue) in FIGURES.items():
        each = (revenue / orders).quantize(Decimal("0.01"))
        totals = [each] * (orders - 1) + [revenue - each * (orders - 1)]
        rows += [(arm, 1000 * ord(arm) + i, t) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "arm string, order_id bigint, order_total decimal(28,2)")


def _population(spark):
    return spark.createDataFrame([(a, f[0]) for a, f in FIGURES.items()], "arm string, base_users bigint")


def test_revenue_report(spark):
    rows = reports.revenue_metrics(_order_totals(spark), _population(spark)).collect()
    assert [tuple(r) for r in rows] == [
        ("a", 2497, 67, 1961.63, 131429.0, 52.63),
        ("b", 2736, 51, 1908.96, 97357.0, 35.58),
    ]


def test_attribution(spark):
    row = reports.revenue_attribution(_order_totals(spark), _population(spark)).first()
    assert tuple(row) == ("a", "b", 52.63, 35.58, -17.05, -16.07, -0.98)


def test_conversion_uses_buyers(spark):
    df = spark.createDataFrame([(a, f[1], f[0]) for a, f in FIGURES.items()], "arm string, k long, n long")
    assert [r[0] for r in df.orderBy("arm").select(percent(F.col("k"), F.col("n"))).collect()] == [2.64, 1.79]


def test_buyers_in_place_of_orders_would_not_reproduce_the_split(spark):
    # With one order per buyer the conversion effect moves off the published -16.07.
    rows = []
    for arm, (_, buyers, _, revenue) in FIGURES.items():
        each = (revenue / buyers).quantize(Decimal("0.01"))
        rows += [(arm, i, each) for i in range(buyers - 1)] + [(arm, buyers, revenue - each * (buyers - 1))]
    totals = spark.createDataFrame(rows, "arm string, order_id bigint, order_total decimal(28,2)")
    row = reports.revenue_attribution(totals, _population(spark)).first()
    assert row.conversion_rate_impact != -16.07


def test_halves_are_rounded_once_from_exact_figures(spark):
    # 200 users an arm; revenue per user 100.00 and 100.335, average order 200.00 and 200.67.
    totals = [("a", i, Decimal("200.00")) for i in range(100)] + [("b", i, Decimal("200.67")) for i in range(100)]
    totals = spark.createDataFrame(totals, "arm string, order_id bigint, order_total decimal(28,2)")
    users = spark.createDataFrame([("a", 200), ("b", 200)], "arm string, base_users bigint")
    assert tuple(reports.revenue_attribution(totals, users).first()) == ("a", "b", 100.0, 100.34, 0.34, 0.0, 0.34)


def test_large_order_ids_are_read_exactly(spark):
    ids = ["9007199254740993.0", "9223372036854775807", '"9007199254740993"']
    rows = [(i, "c", "checkout_completed", f'{{"order_id":{text}}}') for i, text in enumerate(ids)]
    events = spark.createDataFrame(rows, "event_id long, client_id string, event_name string, event_data string")
    assert [r.order_id for r in orders.checkout_order_ids(events).orderBy("event_id").collect()] == [2**53 + 1, 2**63 - 1, 2**53 + 1]
