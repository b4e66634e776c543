"""Sales aggregation, ranking and reported-figure lookups on hand-made records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import relational, sales

FIRST = [(2015, 325), (2016, 100), (2017, 15), (2018, 1000), (2019, 50), (2020, 750),
         (2021, 950), (2022, 400)]
FURTHER = [(2016, 250), (2017, 600), (2019, 75), (2020, 225), (2016, 350), (2017, 400)]


def records(spark, rows):
    return spark.createDataFrame(rows, "year int, euros int")


def test_single_source_lookups(spark):
    df = records(spark, FIRST)
    assert [r["euros"] for r in relational.filter_equals(df, "year", 2019).collect()] == [50]
    top = relational.largest_record(df, "euros", ["year"]).first()
    assert (top["year"], top["euros"]) == (2018, 1000)
    assert relational.filter_equals(df, "year", 2030).count() == 0


def test_multi_source_totals(spark):
    df = relational.combine_sources(records(spark, FIRST), records(spark, FURTHER))
    assert df.count() == 14
    totals = {r["year"]: r["total"] for r in sales.yearly_totals(df).collect()}
    assert totals == {2015: 325, 2016: 700, 2017: 1015, 2018: 1000, 2019: 125, 2020: 975,
                      2021: 950, 2022: 400}
    assert [tuple(r) for r in sales.year_total(df, 2019).collect()] == [(2019, 125)]
    assert sales.year_total(df, 2030).count() == 0
    best = sales.best_group(sales.yearly_totals(df), "year").first()
    assert (best["year"], best["total"]) == (2017, 1015)


def order_lines(spark, rows):
    schema = "orderdate timestamp_ntz, quantityordered int, priceeach double"
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(d) if d else None, q, p) for d, q, p in rows], schema)


def test_best_selling_days_ties_and_nulls(spark):
    df = order_lines(spark, [
        ("2020-01-01", 2, 10.0), ("2020-01-02", 3, 10.0),
        ("2020-01-03", 6, 5.0), ("2020-01-03", None, 5.0),
        (None, 1, 1.0), ("2020-01-04", None, 3.0),
    ])
    got = [(r["rank"], str(r["order_date"]), r["total_sales"]) for r in
           sales.best_selling_days(df, 10).collect()]
    assert got == [(1, "2020-01-02", 30.0), (2, "2020-01-03", 30.0), (3, "2020-01-01", 20.0),
                   (4, "None", 1.0), (5, "2020-01-04", None)]
    late = df.unionByName(order_lines(spark, [("2020-01-01", 1, 25.5)]))
    top = sales.best_selling_days(late, 1).first()
    assert (str(top["order_date"]), top["total_sales"]) == ("2020-01-01", 45.5)


def test_quarantine_order(spark):
    df = order_lines(spark, [(None, None, None), ("2020-01-01", None, None),
                             ("2020-01-01", 1, None), ("2020-01-01", 0, 0.0)])
    got = [r["problem"] for r in sales.order_line_problems(df).collect()]
    assert got == ["missing_date", "missing_quantity", "missing_price", None]


def test_sales_view_rounds_half_up(spark):
    df = order_lines(spark, [("2020-01-01 13:00:00", 2, 2.675), ("2020-01-02", 1, 0.125)])
    got = [(str(r["order_date"]), r["quantity"], str(r["price_each"])) for r in
           sales.sales_view(df).collect()]
    assert got == [("2020-01-01", 2, "2.68"), ("2020-01-02", 1, "0.13")]


def test_top_n_plans_without_global_sort(spark, tables_dir):
    from ledgerline.plans import retail
    plan = retail.best_selling_days(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_used_columns(spark, tables_dir):
    from ledgerline.plans import reports
    plan = reports.report_year_total(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2019)]" in plan
    assert "ReadSchema: struct<year:int,euros:int>" in plan


def test_largest_line_tie_break(spark):
    df = spark.createDataFrame([(2, 1, 3, 2.0), (1, 2, 2, 3.0), (1, 1, 6, 1.0), (3, 1, None, 9.0)],
                               "ordernumber long, orderlinenumber int, quantityordered int, priceeach double")
    top = sales.largest_line(df).first()
    assert (top["ordernumber"], top["orderlinenumber"], top["revenue"]) == (1, 1, 6.0)
    assert sales.largest_line(df.where(F.col("quantityordered").isNull())).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from ledgerline.operators import text
    lines = spark.read.parquet(f"{tables_dir}/order_lines.parquet")
    words = spark.read.parquet(f"{tables_dir}/text_lines.parquet")
    results = []
    for parts in (1, 3, 11):
        days = [tuple(r)[:2] for r in sales.best_selling_days(lines.repartition(parts), 10).collect()]
        freq = sorted(map(tuple, text.word_line_frequencies(words.repartition(parts)).collect()))
        results.append((days, freq))
    assert results[0] == results[1] == results[2]


def brute_best_days(rows, n):
    totals = {}
    for d, q, p in rows:
        day = d[:10] if d else None
        value = q * p if q is not None and p is not None else None
        have, total = totals.get(day, (False, 0.0))
        totals[day] = (have or value is not None, total + (value or 0.0))
    ranked = sorted(((day, total if have else None) for day, (have, total) in totals.items()),
                    key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0] is None, t[0] or ""))
    return [(i + 1, day, total) for i, (day, total) in enumerate(ranked[:n])]


def test_best_days_against_brute_force(spark):
    import random

    rnd = random.Random(3)
    days = [None, "2020-01-01", "2020-01-02", "2020-01-03", "2021-06-30"]
    rows = [(rnd.choice(days), rnd.choice([None, -2, 0, 1, 3]), rnd.choice([None, 0.0, 2.5, 4.0]))
            for _ in range(200)]
    df = order_lines(spark, rows)
    for n in (1, 3, 10):
        got = [(r["rank"], str(r["order_date"]) if r["order_date"] else None, r["total_sales"])
               for r in sales.best_selling_days(df, n).collect()]
        assert got == brute_best_days(rows, n)
