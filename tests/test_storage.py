"""Month stores, backfill restarts and CSV round trips."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.plans import backfill
from riskfold.sources import stores, tables

D = dt.date


def bag(rows):
    return Counter(tuple(r) for r in rows)
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("snapshot_date", T.DateType())])


def store_rows(spark, root):
    return sorted(tuple(r) for r in stores.read_store(spark, root, SCHEMA).collect())


def test_write_months_rerun_and_single_month(spark, tmp_path):
    root = str(tmp_path / "store")
    months = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    df = spark.createDataFrame([("a", D(2023, 1, 1)), ("b", D(2023, 2, 1)), ("c", D(2023, 3, 1))], SCHEMA)
    counts = stores.write_months(df, root, months)
    assert counts == {D(2023, 1, 1): 1, D(2023, 2, 1): 1, D(2023, 3, 1): 1}
    stores.write_months(df, root, months)
    assert store_rows(spark, root) == [("a", D(2023, 1, 1)), ("b", D(2023, 2, 1)), ("c", D(2023, 3, 1))]
    changed = spark.createDataFrame([("b2", D(2023, 2, 1))], SCHEMA)
    stores.write_months(changed, root, [D(2023, 2, 1)])
    assert store_rows(spark, root) == [("a", D(2023, 1, 1)), ("b2", D(2023, 2, 1)), ("c", D(2023, 3, 1))]
    stores.write_months(spark.createDataFrame([], SCHEMA), root, [D(2023, 3, 1)])
    assert store_rows(spark, root) == [("a", D(2023, 1, 1)), ("b2", D(2023, 2, 1))]


def test_month_partition_pruning(spark, tmp_path):
    root = str(tmp_path / "store")
    df = spark.createDataFrame([("a", D(2023, 1, 1)), ("b", D(2023, 2, 1))], SCHEMA)
    stores.write_months(df, root, [D(2023, 1, 1), D(2023, 2, 1)])
    plan = stores.read_store(spark, root, SCHEMA).where(F.col("snapshot_date") == D(2023, 2, 1))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in text


def test_backfill_resume_equals_single_run(spark, tmp_path):
    ledger = tables.loan_daily(spark, tables_dir("sf0.001"))
    whole = backfill.LabelBranch(str(tmp_path / "whole"))
    backfill.run_label_backfill(ledger, whole, "2023-01-01", "2023-12-01")
    parted = backfill.LabelBranch(str(tmp_path / "parted"))
    backfill.run_label_backfill(ledger, parted, "2023-01-01", "2023-05-01")
    # A half-written month from a stopped run, left in the gold layer.
    half = stores.read_store(spark, whole.gold, schemas.LABEL_STORE).where(F.col("snapshot_date") == D(2023, 6, 1))
    half.limit(1).drop("snapshot_date").write.mode("append").parquet(f"{parted.gold}/snapshot_date=2023-06-01")
    ran = backfill.run_label_backfill(ledger, parted, "2023-01-01", "2023-12-01", only_unfinished=True)
    assert D(2023, 1, 1) not in ran["gold"] and D(2023, 6, 1) in ran["gold"]
    a = bag(backfill.read_labels(spark, whole).collect())
    b = bag(backfill.read_labels(spark, parted).collect())
    assert a == b and len(a) > 0
    backfill.run_label_backfill(ledger, parted, "2023-01-01", "2023-12-01")
    assert bag(backfill.read_labels(spark, parted).collect()) == a


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("d", T.DateType())])
    # Made-up strings with separators, quotes, line breaks and edge white space.
    rows = [("a,b", 0.1, D(2023, 1, 1)), ('say "hi"', 1e-300, None), ("two\nlines", None, D(2024, 2, 29)),
            ("  padded  ", 123456789.123456789, None), (None, -0.0, None)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "export")
    stores.write_csv(df, path)
    back = stores.read_csv(spark, path, schema).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, df.collect()))


def test_csv_writes_empty_text_quoted_and_null_bare(spark, tmp_path):
    import glob

    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("t", T.StringType())])
    path = str(tmp_path / "export")
    stores.write_csv(spark.createDataFrame([("", None)], schema).coalesce(1), path)
    text = "".join(open(f).read() for f in glob.glob(f"{path}/*.csv"))
    assert text == 's,t\n"",\n'


def tables_dir(sf):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_backfill_equals_single_months_combined(spark, tmp_path):
    ledger = tables.loan_daily(spark, tables_dir("sf0.001"))
    whole = backfill.LabelBranch(str(tmp_path / "whole"))
    backfill.run_label_backfill(ledger, whole, "2023-01-01", "2023-06-01")
    single = backfill.LabelBranch(str(tmp_path / "single"))
    for m in ("2023-03-01", "2023-01-01", "2023-06-01", "2023-02-01", "2023-05-01", "2023-04-01"):
        backfill.run_label_backfill(ledger, single, m, m)
    for read in (backfill.read_bronze, backfill.read_silver, backfill.read_labels):
        assert bag(read(spark, whole).collect()) == bag(read(spark, single).collect())


def test_datamart_rerun_leaves_every_store_unchanged(spark, tmp_path):
    import os

    from riskfold.plans import datamart
    from riskfold.plans import features as feature_plan

    d = tables_dir("sf0.001")
    root = str(tmp_path / "mart")
    feature_tables = {stem: tables.read_table(spark, d, t) for stem, t in schemas.STEM_TABLES.items()}
    datamart.run_datamart(spark, tables.loan_daily(spark, d), feature_tables, root, "2023-01-01", "2024-12-01")
    branch = feature_plan.FeatureBranch(root)
    paths = [backfill.LabelBranch(root).bronze, backfill.LabelBranch(root).silver, backfill.LabelBranch(root).gold,
             branch.store, branch.vocabulary, branch.rejected] + [branch.silver(n) for n in feature_plan.SILVER_SCHEMAS]

    def snapshot():
        return {p: bag(spark.read.parquet(p).collect()) for p in paths}

    first = snapshot()
    datamart.run_datamart(spark, tables.loan_daily(spark, d), feature_tables, root, "2023-01-01", "2024-12-01")
    assert snapshot() == first
    assert all(os.path.isdir(p) for p in paths)
    names = spark.read.parquet(branch.silver("features_attributes")).columns
    assert "Name" not in names and "SSN" not in names


def test_land_csv_folder_by_stem(spark, tmp_path):
    from riskfold.sources import landing_folder

    folder = tmp_path / "data"
    folder.mkdir()
    # Made-up CSV drops, one of them a ledger landed elsewhere.
    (folder / "features_attributes.csv").write_text('Customer_ID,Name,Age\nC1,"Doe, J",34_\nC2,,\n')
    (folder / "feature_clickstream.csv").write_text("fe_1,Customer_ID\n5,C1\n")
    (folder / "lms_loan_daily.csv").write_text("loan_id\nL1\n")
    (folder / "readme.txt").write_text("not a table")
    landed = landing_folder.land_csv_folder(spark, str(folder), str(tmp_path / "bronze"), {}, skip=["lms_loan_daily"])
    assert sorted(landed) == ["feature_clickstream", "features_attributes"]
    rows = sorted(tuple(r) for r in landed["features_attributes"].collect())
    assert rows == [("C1", "Doe, J", "34_"), ("C2", None, None)]


def test_enforce_types_truncates_and_nulls(spark):
    from riskfold.operators.cleaning import enforce_types

    df = spark.createDataFrame([("3.0", "x", "2023-01-05"), ("3.9", "y", "bad"), ("abc", None, None)],
                               "n string, s string, d string")
    out = enforce_types(df, {"n": T.IntegerType(), "d": T.DateType()})
    assert out.columns == ["n", "s", "d"]
    assert [tuple(r) for r in out.collect()] == [(3, "x", D(2023, 1, 5)), (3, "y", None), (None, None, None)]


def test_read_month_prunes(spark, tmp_path):
    root = str(tmp_path / "store")
    df = spark.createDataFrame([("a", D(2023, 1, 1)), ("b", D(2023, 2, 1))], SCHEMA)
    stores.write_months(df, root, [D(2023, 1, 1), D(2023, 2, 1)])
    assert [r.k for r in stores.read_month(spark, root, SCHEMA, D(2023, 2, 1)).collect()] == ["b"]


def test_emptied_month_of_a_nested_store_loses_its_rows(spark, tmp_path):
    import datetime as dt

    from riskfold.sources import stores

    root, months = str(tmp_path / "labels"), [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = spark.createDataFrame([(1, "a", months[0]), (2, "b", months[1])], "v int, kind string, snapshot_date date")
    for df in (rows, rows.where("v = 2")):
        stores.write_months(df, root, months, partition_by=["kind", "snapshot_date"])
    assert [r.v for r in spark.read.schema(rows.schema).parquet(root).collect()] == [2]
