"""Edge cases of the column functions, under ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions import calendar, csvline, delinquency, parsing
from riskfold.operators import labels, ledger


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.StringType())]))
    return [r[0] for r in df.select(fn(F.col("x")).cast(dtype)).collect()]


def test_whole_amount(spark, ansi):
    got = apply(spark, parsing.parse_whole_amount, ["52312.68_", "2.5", "-7.5", "_500", "abc", None, "1_000", "12.50_",
                                                  ".5", "5.", "1e3", "2E-1", "-1.5e+2_", "1e", "1e2e3", "1.2.3", "."], "double")
    assert got == [52313.0, 3.0, -8.0, None, None, None, None, 13.0, 1.0, 5.0, 1000.0, 0.0, -150.0, 1.0, None, None, None]


def test_count(spark, ansi):
    got = apply(spark, parsing.parse_count, ["4_", "-1", "3.0", "10.4", "10.5", "-100", "1.2.3", "_", None, ".5", "5.", "1e3", "2E-1", "."], "int")
    assert got == [4, 1, 3, 10, 11, 100, None, None, None, 1, 5, 13, 21, None]


def test_amount(spark, ansi):
    got = apply(spark, parsing.parse_amount, ["__10000__", "809.98_", "-4.14", ".5", "80.416", "1,200.5", "_", None, "12.5.3", "5.",
                                            "1e3", "2E-1", "-3.126e1_"], "double")
    assert got == [10000.0, 809.98, 4.14, 5.0, 80.42, None, None, None, None, 5.0, 1000.0, 0.2, 31.26]


def test_truncated_amount(spark, ansi):
    assert apply(spark, parsing.parse_truncated_amount, ["11.97", "-0.39", "__3.005__"], "int") == [11, 0, 3]


def test_age(spark, ansi):
    got = apply(spark, parsing.parse_age, ["34_", "-25", "0", "130", "131", "25.0", "abc", None, "0007", "99999999999999"], "int")
    assert got == [34, 25, 0, 130, 131, 250, None, None, 7, None]


def test_duration(spark, ansi):
    got = apply(spark, parsing.duration_to_days, ["10 Years and 9 Months", "1 year", "7months", "NA", None, "3 YEARS AND 1 MONTHS"], "int")
    assert got == [3920, 365, 210, 0, 0, 1125]


def test_category(spark, ansi):
    got = apply(spark, parsing.category_or_unknown, ["Good", "_", "!@9#", "Élevé", None, " Lawyer", "3D_Artist", "lawyer", ""])
    assert got == ["Good", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "lawyer", "Unknown"]


DELINQUENCY_CASES = [
    # snapshot, due, overdue, missed, first_missed, dpd, label
    ("2023-07-01", "1000", "0", 0, None, 0, 0),
    ("2023-07-01", "0", "0", 0, None, 0, 0),
    ("2023-07-01", "1000", "1000", 1, "2023-06-01", 30, 1),
    ("2023-07-01", "1000", "1", 1, "2023-06-01", 30, 1),
    ("2023-07-01", "1000", "2500", 3, "2023-04-01", 91, 1),
    ("2023-03-01", "1000", "1000", 1, "2023-02-01", 28, 0),
    ("2024-03-01", "1000", "1000", 1, "2024-02-01", 29, 0),
    ("2023-07-01", "0", "500", 0, None, None, 0),
    ("2023-07-01", None, "500", 0, None, None, 0),
    ("2023-07-01", "1000", None, 0, None, 0, 0),
    ("2023-07-01", "1000", "-1500", -1, None, 0, 0),
    ("2023-07-01", "333.33", "999.99", 3, "2023-04-01", 91, 1),
    ("2023-07-01", "0.70", "2.10", 3, "2023-04-01", 91, 1),
]


def test_delinquency_rules(spark, ansi):
    rows = [
        ("L1", "C1", dt.date(2023, 1, 1), 10, 6, Decimal("1000"),
         Decimal(d) if d else None, Decimal("0"), Decimal(o) if o else None, Decimal("0"),
         dt.date.fromisoformat(s))
        for s, d, o, *_ in DELINQUENCY_CASES
    ]
    schema = T.StructType([f for f in ledger.schemas.SILVER_LEDGER.fields][:11])
    typed = spark.createDataFrame(rows, schema)
    out = ledger.with_delinquency(typed).select(
        "installments_missed", "first_missed_date", "dpd", delinquency.default_label("dpd", 30).alias("label")
    ).collect()
    expected = [
        (m, dt.date.fromisoformat(f) if f else None, dpd, label)
        for _, _, _, m, f, dpd, label in DELINQUENCY_CASES
    ]
    assert [tuple(r) for r in out] == expected


def test_ceil_ratio_exact(spark, ansi):
    from fractions import Fraction
    import math

    pairs = [("2.10", "0.70"), ("999.99", "333.33"), ("-2.5", "1"), ("2.5", "-1"), ("0.01", "1000000000000.00"), ("7", "0")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(delinquency.ceil_ratio("n", "d")).collect()]
    want = [math.ceil(Fraction(a) / Fraction(b)) if Fraction(b) != 0 else None for a, b in pairs]
    assert got == want


def test_month_starts():
    assert calendar.month_starts("2023-11-15", "2024-01-01") == [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    assert calendar.month_starts("2024-03-01", "2024-01-01") == []


def test_dpd_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 29, 30, 59, 60, 89, 90, 400, None, -3]], "d int")
    got = [r[0] for r in df.select(delinquency.dpd_bucket("d")).collect()]
    assert got == ["current", "1-29", "1-29", "30-59", "30-59", "60-89", "60-89", "90+", "90+", "unknown", "current"]


def test_csv_fields(spark):
    # Made-up CSV lines covering quoting edge cases.
    lines = ['a,"b,c",d', '"say ""hi""",,x', '"",  y ,z', 'one']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r[0] for r in df.select(csvline.fields("line")).collect()]
    assert got == [["a", "b,c", "d"], ['say "hi"', None, "x"], ["", "  y ", "z"], ["one"]]
    balanced = [r[0] for r in spark.createDataFrame([('a,"b',), ('a,"b"',)], "line string")
                .select(csvline.quotes_balanced("line")).collect()]
    assert balanced == [False, True]


def test_long_numbers_keep_their_size(spark):
    df = spark.createDataFrame([("123456789012345678901",), ("9" * 40,)], "v string")
    rows = df.select(parsing.parse_amount("v").alias("a"), parsing.parse_whole_amount("v").alias("w"),
                     parsing.duration_to_days(F.concat("v", F.lit(" Years"))).alias("d")).collect()
    assert [(r.a, r.w, r.d) for r in rows] == [(1.2345678901234568e20,) * 2 + (2**31 - 1,), (1e40, 1e40, 2**31 - 1)]
    early = spark.sql("select date'2024-03-01' as d, 90000000 as m").select(
        delinquency.first_missed_date("d", "m").cast("string").alias("f")).first().f
    assert early == "0001-01-01"


def test_csv_lines_of_any_width_and_odd_characters(spark):
    lines = {",".join(['"a,b"'] * 20000): ["a,b"] * 20000, '"p q",1': ["p q", "1"],
             'a\x1fb,"\x1f""",': ["a\x1fb", '\x1f"', None], "a\r\r": ["a\r"]}
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    assert {r.l: r.f for r in df.select("l", csvline.fields(csvline.without_line_end("l")).alias("f")).collect()} == lines


def test_lateness_counts_fractions_of_a_second(spark):
    df = spark.sql("select date'2024-01-01' d, t from values (timestamp'2024-02-01 00:00:00'), "
                   "(timestamp'2024-02-01 00:00:00.5') as v(t)")
    assert sorted(r[0] for r in df.select(ledger.arrived_late("d", "t")).collect()) == [False, True]


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).selectExpr("cast(id % 1500 as string) loan_id", "cast(id % 1500 % 2 as int) label")
    draws = [sorted(labels.stratified_sample(rows.repartition(n), {0: 0.1, 1: 0.5}, 7).collect()) for n in (1, 7)]
    assert draws[0] == draws[1] and 1000 < len(draws[0]) < 1400
