"""Operators on small hand-built tables, including odd rows (NULLs, repeats, ties)."""

import datetime as dt
from collections import Counter

from riskfold import schemas
from riskfold.operators import encoding, features, labels, ledger, monitoring, portfolio
from riskfold.operators.latest import latest_per_key

D = dt.date


def bag(rows):
    return Counter(tuple(r) for r in rows)


def ledger_rows(spark, rows):
    """Rows of (loan_id, customer, snapshot, installment, due, paid, overdue, days to arrival)."""
    full = [
        (loan, cust, D(2023, 1, 1), 12, inst, 1000.0, due, paid, overdue, 500.0, snap,
         dt.datetime.combine(snap, dt.time()) + dt.timedelta(days=ing))
        for loan, cust, snap, inst, due, paid, overdue, ing in rows
    ]
    return spark.createDataFrame(full, schemas.LOAN_DAILY)


def test_vocabulary_and_encoding(spark):
    values = ["c", "c", "c", "Z", "Z", "a", "a", "b", "b", "d", None]
    df = spark.createDataFrame([(v,) for v in values], "Occupation string")
    vocab = encoding.fit_vocabulary(encoding.category_values(df, ["Occupation"]))
    codes = {r["value"]: r["code"] for r in vocab.collect()}
    assert codes == {"c": 0, "Z": 1, "a": 2, "b": 3, "d": 4}
    probe = spark.createDataFrame([("a",), (None,), ("unseen",)], "Occupation string")
    assert [r[0] for r in encoding.encode(probe, vocab, ["Occupation"]).collect()] == [2, 5, 5]


def test_vocabulary_matches_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    values = ["b", "a", "b", "C", "a", "c", "C", "b", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    model = StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep").fit(df)
    ours = {r["value"]: r["code"] for r in encoding.fit_vocabulary(encoding.category_values(df, ["v"])).collect()}
    assert ours == {label: i for i, label in enumerate(model.labels)}


def test_extend_vocabulary_keeps_codes(spark):
    old = spark.createDataFrame([("col", v) for v in ["a", "a", "b"]], "column_name string, value string")
    new = spark.createDataFrame([("col", v) for v in ["z", "b", "y", "y", None]], "column_name string, value string")
    saved = encoding.fit_vocabulary(old)
    extended = {r["value"]: r["code"] for r in encoding.extend_vocabulary(saved, new).collect()}
    assert extended == {"a": 0, "b": 1, "y": 2, "z": 3}


def test_latest_clickstream_null_dates_and_ties(spark):
    fe = [None] * 20
    rows = [
        (*([1] + fe[1:]), "C1", D(2023, 1, 1)),
        (*([9] + fe[1:]), "C1", None),
        (*([2] + fe[1:]), "C1", D(2024, 12, 1)),
        (*([None] + fe[1:]), "C1", D(2024, 12, 1)),
        (*([5] + fe[1:]), "c1", None),
        (*([5] + fe[1:]), "c1", None),
    ]
    out = features.latest_clickstream(spark.createDataFrame(rows, schemas.CLICKSTREAM)).collect()
    got = {r["Customer_ID"]: (r["snapshot_date"], r["fe_1"]) for r in out}
    assert got == {"C1": (D(2024, 12, 1), 2), "c1": (None, 5)}
    assert len(out) == 2


def test_latest_per_key_one_row_per_key(spark):
    df = spark.createDataFrame([(k % 3, v) for k, v in enumerate(range(30))], "k int, v int")
    out = latest_per_key(df, ["k"], ["v"]).collect()
    assert sorted((r.k, r.v) for r in out) == [(0, 27), (1, 28), (2, 29)]


def test_ledger_versions_and_duplicates(spark):
    snap = D(2023, 7, 1)
    rows = [
        ("L1", "C1", snap, 6, 100.0, 0.0, 100.0, 10),
        ("L1", "C1", snap, 6, 100.0, 0.0, 100.0, 10),   # exact repeat
        ("L1", "C1", snap, 6, 100.0, 100.0, 0.0, 40),   # re-sent later, corrected
        ("L2", None, snap, 6, None, None, 50.0, 5),
    ]
    df = ledger_rows(spark, rows)
    latest = {r.loan_id: r for r in ledger.latest_versions(df).collect()}
    assert latest["L1"].paid_amt == 100.0 and len(latest) == 2
    report = ledger.duplicate_report(df).collect()
    assert [(r.loan_id, r.copies, r.versions) for r in report] == [("L1", 3, 2)]


def test_duplicate_report_counts_rows_only_after_the_shuffle(spark, capsys):
    ledger.duplicate_report(spark.createDataFrame([], schemas.LOAN_DAILY)).explain()
    above, exchange, below = capsys.readouterr().out.rpartition("Exchange")
    assert "Aggregate" in above and exchange and "Aggregate" not in below


def test_quarantine_rules(spark):
    rows = [
        ("L1", None, D(2023, 7, 1), 1, 0.0, 0.0, 5.0, 0),
        ("L2", " C2", D(2023, 7, 2), 1, 10.0, 0.0, -1.0, 80),
        ("L3", "C3", D(2023, 7, 1), 1, 10.0, 10.0, 0.0, 0),
    ]
    got = sorted((r.loan_id, r.rule) for r in ledger.quarantine(ledger_rows(spark, rows)).collect())
    assert got == [
        ("L1", "customer_missing"), ("L1", "overdue_without_due"),
        ("L2", "customer_untrimmed"), ("L2", "late"), ("L2", "not_month_start"), ("L2", "overpaid"),
    ]
    assert [r.loan_id for r in ledger.passing_rows(ledger_rows(spark, rows)).collect()] == ["L3"]


def test_snapshot_gaps(spark):
    rows = [("L1", "C", D(2023, m, 1), m, 1.0, 1.0, 0.0, 0) for m in (1, 2, 5, 5, 6)]
    rows.append(("L1", "C", D(2023, 3, 15), 3, 1.0, 1.0, 0.0, 0))
    rows.append(("L2", "C", D(2023, 1, 1), 1, 1.0, 1.0, 0.0, 0))
    got = sorted((r.loan_id, r.missing_month) for r in ledger.snapshot_gaps(ledger_rows(spark, rows)).collect())
    assert got == [("L1", D(2023, 3, 1)), ("L1", D(2023, 4, 1))]


def test_month_slices_take_only_month_starts(spark):
    rows = [("L1", "C", D(2023, 1, 1), 1, 1.0, 1.0, 0.0, 0), ("L1", "C", D(2023, 1, 2), 1, 1.0, 1.0, 0.0, 0),
            ("L1", "C", D(2022, 12, 1), 1, 1.0, 1.0, 0.0, 0)]
    df = ledger_rows(spark, rows)
    assert [r.snapshot_date for r in ledger.month_slices(df, "2023-01-01", "2024-12-01").collect()] == [D(2023, 1, 1)]
    assert ledger.unlanded_rows(df, "2023-01-01", "2024-12-01").count() == 2


def test_feature_store_outer_join(spark):
    def fin(ids):
        return spark.createDataFrame(
            [(i, *([None] * 10), "Good", None, None, "Yes", None, None, "Low", None, D(2023, 1, 1), 0) for i in ids],
            schemas.CLEAN_FINANCIALS,
        )

    def attr(ids):
        return spark.createDataFrame([(i, 30, "Lawyer", D(2023, 1, 1)) for i in ids], schemas.CLEAN_ATTRIBUTES)

    def click(ids):
        return spark.createDataFrame([(*([1] * 20), i, D(2023, 1, 1)) for i in ids], schemas.CLICKSTREAM)

    f, a, c = fin(["A", "B"]), attr(["B", "C"]), click(["C", "D"])
    vocab = features.fit_feature_vocabulary(f, a)
    store = features.feature_store(f, a, c, vocab).collect()
    assert sorted(r.Customer_ID for r in store) == ["A", "B", "C", "D"]
    assert {r.Customer_ID for r in store if r.snapshot_date is None} == {"C", "D"}
    assert len(store[0]) == 43
    f2, a2, c2 = fin(["A", "A"]), attr(["A", "A"]), click(["A"])
    assert features.feature_store(f2, a2, c2, features.fit_feature_vocabulary(f2, a2)).count() == 4
    dup = features.key_duplicates(f2, a2, c2).collect()
    assert [(r.store_rows, r.financials_rows, r.attributes_rows, r.clickstream_rows) for r in dup] == [(4, 2, 2, 1)]


def test_labels_and_grid(spark):
    silver = spark.createDataFrame(
        [("L1", "C1", 6, 30, D(2023, 7, 1)), ("L2", "C2", 6, None, D(2023, 7, 1)), ("L3", "C3", 3, 95, D(2023, 4, 1))],
        "loan_id string, Customer_ID string, mob int, dpd int, snapshot_date date",
    )
    got = sorted((r.loan_id, r.label, r.label_def) for r in labels.label_store(silver).collect())
    assert got == [("L1", 1, "30dpd_6mob"), ("L2", 0, "30dpd_6mob")]
    grid = {(r.loan_id, r.label_def): r.label for r in labels.label_grid(silver, [30, 90], [3, 6]).collect()}
    assert grid == {("L1", "30dpd_6mob"): 1, ("L1", "90dpd_6mob"): 0, ("L2", "30dpd_6mob"): 0,
                    ("L2", "90dpd_6mob"): 0, ("L3", "30dpd_3mob"): 1, ("L3", "90dpd_3mob"): 1}


def test_roll_rates_need_consecutive_months(spark):
    silver = spark.createDataFrame(
        [("L1", D(2023, 1, 1), 0), ("L1", D(2023, 2, 1), 31), ("L1", D(2023, 4, 1), 0), ("L2", D(2023, 2, 1), None)],
        "loan_id string, snapshot_date date, dpd int",
    )
    got = [(r.snapshot_date, r.from_bucket, r.to_bucket, r.loans, r.roll_rate) for r in portfolio.roll_rates(silver).collect()]
    assert got == [(D(2023, 2, 1), "current", "30-59", 1, 1.0)]


def test_top_customers_ranked_with_ties(spark):
    from decimal import Decimal

    rows = [(f"C{i % 12}", f"L{i}", Decimal(100 if i % 12 < 3 else i), D(2024, 12, 1)) for i in range(24)]
    rows.append((None, "Lx", Decimal(10 ** 6), D(2024, 12, 1)))
    silver = spark.createDataFrame(rows, "Customer_ID string, loan_id string, balance decimal(18,2), snapshot_date date")
    out = portfolio.top_customers_by_balance(silver, "2024-12-01").collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    assert [r.Customer_ID for r in out[:4]] == ["C0", "C1", "C2", "C11"]
    assert None not in [r.Customer_ID for r in out]


def test_population_stability_against_direct_formula(spark):
    import math

    rows = [("c", v, D(2023, 1, 1)) for v in ["a"] * 6 + ["b"] * 4] + [("c", v, D(2024, 1, 1)) for v in ["a", "z", None, None]]
    values = spark.createDataFrame(rows, "column_name string, value string, snapshot_date date")
    psi = monitoring.population_stability(values, 2023, 2024).collect()[0].psi
    p = {"a": 0.25, "z": 0.25, None: 0.5, "b": 0.0001}
    q = {"a": 0.6, "b": 0.4, "z": 0.0001, None: 0.0001}
    assert abs(psi - sum((p[v] - q[v]) * math.log(p[v] / q[v]) for v in p)) < 1e-12


def test_upsert_is_order_independent(spark):
    a = spark.createDataFrame([("C1", 30, "X", D(2023, 1, 1)), ("C2", 40, "Y", D(2024, 1, 1))], schemas.CLEAN_ATTRIBUTES)
    b = spark.createDataFrame([("C1", 31, "Z", D(2024, 1, 1)), ("C2", 41, "W", D(2023, 1, 1))], schemas.CLEAN_ATTRIBUTES)
    order = ["snapshot_date", "Age", "Occupation"]
    one = monitoring.upsert_latest(monitoring.upsert_latest(None, a, ["Customer_ID"], order), b, ["Customer_ID"], order)
    two = monitoring.upsert_latest(monitoring.upsert_latest(None, b, ["Customer_ID"], order), a, ["Customer_ID"], order)
    assert bag(one.collect()) == bag(two.collect())
    assert {r.Customer_ID: r.Age for r in one.collect()} == {"C1": 31, "C2": 40}


def test_arrival_counts(spark):
    rows = [("L1", "C", D(2023, 1, 1), 1, 1.0, 1.0, 0.0, 31), ("L2", "C", D(2023, 1, 1), 1, 1.0, 1.0, 0.0, 32),
            ("L3", "C", D(2023, 1, 20), 1, 1.0, 1.0, 0.0, 0)]
    got = portfolio.arrival_counts(ledger_rows(spark, rows)).collect()
    # Arriving 31 days after the snapshot is on time, 32 days is late.
    assert [(r.snapshot_month, r.on_time_rows, r.late_rows) for r in got] == [(D(2023, 1, 1), 2, 1)]


def test_as_of_lookup_against_brute_force(spark):
    import random

    from riskfold.operators.asof import as_of_lookup

    rng = random.Random(3)
    days = [D(2023, m, 1) for m in range(1, 13)]
    sources = {name: [(f"C{rng.randint(0, 5)}", rng.choice(days + [None]), rng.randint(0, 99)) for _ in range(60)]
               for name in ("one", "two")}
    # A hot key: many probe rows on few dates.
    probes = [("C0", rng.choice(days)) for _ in range(300)] + [(f"C{rng.randint(0, 7)}", rng.choice(days)) for _ in range(40)]
    got = as_of_lookup(
        spark.createDataFrame(probes, "k string, t date"),
        {name: (spark.createDataFrame(facts, f"k string, t date, v_{name} int"), [f"v_{name}"]) for name, facts in sources.items()},
        "k", "t",
    ).collect()
    expected = set()
    for k, t in set(probes):
        row = (k, t)
        for facts in sources.values():
            row += max(((ft, v) for fk, ft, v in facts if fk == k and ft is not None and ft <= t), default=(None, None))
        expected.add(row)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_require_not_null_and_range(spark):
    from riskfold.operators.cleaning import require_not_null, require_range

    df = spark.createDataFrame([(1, 5), (None, 5), (3, 50), (4, None), (-1, 1)], "a int, b int")
    assert [tuple(r) for r in require_not_null(df, ["a", "b"]).collect()] == [(1, 5), (3, 50), (-1, 1)]
    assert [tuple(r) for r in require_range(df, {"a": (0, 3), "b": (0, None)}).collect()] == [(1, 5), (3, 50)]
