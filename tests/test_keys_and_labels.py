"""Dense keys, per-group top-k, exact rounding and display labels."""

import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.operators.ordering import dense_keys, first_k_per_group


def test_dense_keys_follow_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).distinct()
    keyed = dense_keys(df, "k", 100, "n", partitions=7)
    expected = df.withColumn("e", F.row_number().over(Window.orderBy("k")) + 100)
    joined = keyed.join(expected, "k")
    assert joined.filter(F.col("n") != F.col("e")).count() == 0
    assert keyed.count() == df.count()


def test_first_k_per_group_with_a_hot_group(spark):
    # one group holds most rows; k differs per group, one k is null (no rows)
    rows = [(1 if i % 10 else 2 + i % 3, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, o long").withColumn(
        "k", F.when(F.col("g") == 1, 5).when(F.col("g") == 2, 1).when(F.col("g") == 3, None)
        .otherwise(1000))
    got = {(r.g, r.o) for r in first_k_per_group(df, "g", "o", F.col("k"), 4).collect()}
    by_group = {}
    for g, o in rows:
        by_group.setdefault(g, []).append(o)
    limits = {1: 5, 2: 1, 3: None, 4: 1000}
    want = set()
    for g, os_ in by_group.items():
        os_.sort()
        keep = os_[:limits[g] or 0]
        want |= {(g, o) for o in keep}
    assert got == want


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 8), (2, 3), (0, 5), (5, 0), (None, 2),
                                (10 ** 15 + 1, 2 * 10 ** 15)], "n long, d long")
    got = [r.v for r in df.select(num.half_up_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    D = decimal.Decimal
    assert got == [D("0.13"), D("-0.13"), D("0.38"), D("0.67"), D("0.00"), None, None, D("0.50")]


def test_prices_and_vat(spark):
    df = spark.createDataFrame([(decimal.Decimal("35.00"), decimal.Decimal("12.50")),
                                (decimal.Decimal("0.02"), decimal.Decimal("25.00")),
                                (decimal.Decimal("-5.00"), decimal.Decimal("0.00"))],
                               "p decimal(10,2), d decimal(5,2)")
    rows = df.select(num.final_price(F.col("p"), F.col("d")).alias("price"),
                     num.net_of_vat(F.col("p")).alias("net"), num.vat_of(F.col("p")).alias("vat"),
                     tx.money_label(F.col("p")).alias("label")).collect()
    D = decimal.Decimal
    assert [(r.price, r.net, r.vat, r.label) for r in rows] == [
        (D("30.63"), D("29.41"), D("5.59"), "Bs 35.00"),
        (D("0.02"), D("0.02"), D("0.00"), "Bs 0.02"),
        (D("-5.00"), D("-4.20"), D("-0.80"), "Bs -5.00")]


def test_labels(spark):
    df = spark.createDataFrame([(112, 3.5, 0, 10), (45, 2.449, 6, 10), (0, None, 3, 0),
                                (60, 4.5, None, 10)],
                               "m int, avg double, seats int, cap int")
    rows = df.select(tx.duration_label(F.col("m")).alias("d"),
                     tx.star_label(F.col("avg").cast("decimal(10,1)")).alias("s"),
                     tx.availability_band(F.col("seats"), F.col("cap")).alias("a")).collect()
    assert [(r.d, r.s, r.a) for r in rows] == [
        ("1h 52m", "★★★★☆", "lleno"), ("45m", "★★☆☆☆", "alta"), ("0m", None, "baja"),
        ("1h 00m", "★★★★★", None)]


def test_small_labels(spark):
    import datetime as dt
    df = spark.createDataFrame([("Ana Paz", "Chile", 7, "2026-06-10T19:30"),
                                ("Luis Rojas", None, 12, "2026-06-11T08:05")],
                               "n string, nat string, id long, s string")
    rows = df.select(tx.with_nationality(F.col("n"), F.col("nat")).alias("a"),
                     tx.colour_class(F.col("id")).alias("c"),
                     tx.parse_form_datetime(F.col("s")).alias("t")).collect()
    assert [(r.a, r.c, r.t) for r in rows] == [
        ("Ana Paz · Chile", 2, dt.datetime(2026, 6, 10, 19, 30)),
        ("Luis Rojas", 1, dt.datetime(2026, 6, 11, 8, 5))]


def test_revenue_rollup_display_order(spark, sf001):
    from marquee.plans import reports
    from marquee.sources.tables import Tables
    rows = reports.in_display_order("revenue_rollup",
                                    reports.revenue_rollup(Tables(spark, sf001))).collect()
    types = [r.sale_type for r in rows]
    assert types[-1] == "TOTAL GENERAL"
    first_pass = types.index("Abono")
    assert all(t == "Entrada" for t in types[:first_pass])
    assert rows[first_pass - 1].tariff == "Subtotal"
    details = [r.total for r in rows[:first_pass - 1]]
    assert details == sorted(details, reverse=True)


def test_only_outer_spaces_go(spark):
    rows = [("  bien  \n",), ("   ",), ("",), (None,), ("\ta ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(tx.strip_spaces(F.col("c"))).collect()]
    assert got == ["bien  \n", None, None, None, "\ta"]
