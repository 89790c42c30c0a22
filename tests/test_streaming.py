"""Streaming upserts: restarts, late versions and arrival order."""

import datetime as dt
from collections import Counter
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators import features, labels, ledger
from riskfold.sources import tables
from riskfold.streaming import clickstream as click_stream
from riskfold.streaming import landing as landing_stream
from riskfold.streaming import ledger as ledger_stream

D = dt.date


def bag(rows):
    return Counter(tuple(r) for r in rows)


def tables_dir(sf="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def split_feed(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_ledger_stream_equals_batch_across_restart(spark, tmp_path):
    raw = tables.loan_daily(spark, tables_dir())
    feed = str(tmp_path / "feed")
    split_feed(raw, feed, 4, "ingested_at")
    out = ledger_stream.LedgerStreamStores(str(tmp_path / "out"))
    first = str(tmp_path / "first")
    # First run sees only half of the feed, then stops; the restart gets the rest.
    for i in (1, 2):
        spark.read.schema(schemas.LOAN_DAILY).parquet(f"{feed}/part{i:03d}").write.mode("append").parquet(first)
    ledger_stream.run_ledger_stream(spark, first, out, "2023-01-01", "2024-12-01")
    for i in (3, 4):
        spark.read.schema(schemas.LOAN_DAILY).parquet(f"{feed}/part{i:03d}").write.mode("append").parquet(first)
    ledger_stream.run_ledger_stream(spark, first, out, "2023-01-01", "2024-12-01")
    batch = ledger.deduplicated_silver(raw, "2023-01-01", "2024-12-01")
    assert bag(ledger_stream.read_silver(spark, out).collect()) == bag(batch.collect())
    assert bag(ledger_stream.read_labels(spark, out).collect()) == bag(labels.label_store(batch).collect())


def test_resent_version_corrects_label(spark, tmp_path):
    base = dict(Customer_ID="C1", loan_start_date=D(2023, 1, 1), tenure=12, installment_num=6,
                loan_amt=1000.0, due_amt=100.0, balance=500.0, snapshot_date=D(2023, 7, 1))
    late = dict(base, paid_amt=0.0, overdue_amt=300.0, ingested_at=dt.datetime(2023, 7, 2))
    fixed = dict(base, paid_amt=100.0, overdue_amt=0.0, ingested_at=dt.datetime(2023, 9, 1))
    names = [f.name for f in schemas.LOAN_DAILY.fields]

    def frame(row):
        return spark.createDataFrame([tuple({"loan_id": "L1", **row}[n] for n in names)], schemas.LOAN_DAILY)

    src = str(tmp_path / "src")
    out = ledger_stream.LedgerStreamStores(str(tmp_path / "out"))
    frame(fixed).write.mode("append").parquet(src)
    ledger_stream.run_ledger_stream(spark, src, out, "2023-01-01", "2023-12-01")
    frame(late).write.mode("append").parquet(src)  # an older version arriving later
    ledger_stream.run_ledger_stream(spark, src, out, "2023-01-01", "2023-12-01")
    assert [r.label for r in ledger_stream.read_labels(spark, out).collect()] == [0]


def test_latest_clickstream_stream_ignores_older_late_rows(spark, tmp_path):
    raw = tables.clickstream_features(spark, tables_dir())
    src = str(tmp_path / "src")
    out = click_stream.LatestClickstreamStores(str(tmp_path / "out"))
    # Newest rows first, older ones later: the older ones must never win.
    raw.where(F.col("snapshot_date") >= D(2024, 1, 1)).write.mode("append").parquet(src)
    click_stream.run_latest_clickstream(spark, src, out)
    raw.where((F.col("snapshot_date") < D(2024, 1, 1)) | F.col("snapshot_date").isNull()).write.mode("append").parquet(src)
    got = click_stream.run_latest_clickstream(spark, src, out)
    assert bag(got.collect()) == bag(features.latest_clickstream(raw).collect())


def test_landing_stream_ingests_each_file_once(spark, tmp_path):
    folder = tmp_path / "landing"
    # Made-up landed files.
    files = {
        "d1/features_attributes.csv": "\ufeffCustomer_ID,Age\nC1,34\nC2,\"4,0\"\nC3\n",
        "d2/features_attributes.csv": "Customer_ID,Age\r\nC4,50\r\n",
        "d3/notes_misc.csv": "Customer_ID,note\nC1,\"say \"\"hi\"\"\"\n",
    }
    root = str(tmp_path / "out")
    for i, (name, text) in enumerate(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        got = {r.stem: r.rows for r in landing_stream.run_landing_stream(spark, str(folder), root).collect()}
    assert got == {"features_attributes": 3, "notes_misc": 1}
    again = {r.stem: r.rows for r in landing_stream.run_landing_stream(spark, str(folder), root).collect()}
    assert again == got
    quarantine = spark.read.parquet(os.path.join(root, "quarantine")).collect()
    assert [(r.line, r.reason) for r in quarantine] == [("C3", "field_count")]


def test_arrival_counts_survive_restart(spark, tmp_path):
    from riskfold.operators import portfolio

    raw = tables.loan_daily(spark, tables_dir())
    feed = str(tmp_path / "feed")
    split_feed(raw, feed, 3, "ingested_at")
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    for i in (1, 2):
        spark.read.schema(schemas.LOAN_DAILY).parquet(f"{feed}/part{i:03d}").write.mode("append").parquet(src)
    ledger_stream.run_arrival_counts(spark, src, root)
    spark.read.schema(schemas.LOAN_DAILY).parquet(f"{feed}/part003").write.mode("append").parquet(src)
    got = ledger_stream.run_arrival_counts(spark, src, root)
    assert bag(got.collect()) == bag(portfolio.arrival_counts(raw).collect())


def test_resent_row_rewrites_one_bucket(spark, tmp_path):
    import glob

    raw = tables.loan_daily(spark, tables_dir())
    src = str(tmp_path / "src")
    out = ledger_stream.LedgerStreamStores(str(tmp_path / "out"), buckets=4)
    raw.write.parquet(src)
    ledger_stream.run_ledger_stream(spark, src, out, "2023-01-01", "2024-12-01")

    def files():
        return {p: os.path.getmtime(p) for p in glob.glob(f"{out.silver}/*/*/*.parquet")}

    before = files()
    one = raw.where(F.col("snapshot_date") == D(2024, 3, 1)).limit(1).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")
    )
    one.write.mode("append").parquet(src)
    ledger_stream.run_ledger_stream(spark, src, out, "2023-01-01", "2024-12-01")
    after = files()
    changed = {os.path.dirname(p) for p in set(before) ^ set(after)}
    assert len(changed) == 1 and "snapshot_date=2024-03-01" in changed.pop()
    assert all(after[p] == t for p, t in before.items() if p in after)


def three_files(spark, schema, folder):
    """A table of three customers' rows, each in a file of its own."""
    values = {"snapshot_date": D(2023, 7, 1), "installment_num": 6, "ingested_at": dt.datetime(2023, 7, 2)}
    for i in range(3):
        row = {"loan_id": f"L{i}", "Customer_ID": f"C{i}", **values}
        spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).write.mode("append").parquet(folder)


def batches(root, checkpoint):
    return [p.name for p in (root / "_checkpoints" / checkpoint).glob("commits/[0-9]*")]


def test_waiting_ledger_files_are_merged_at_once(spark, tmp_path):
    three_files(spark, schemas.LOAN_DAILY, str(tmp_path / "src"))
    out = ledger_stream.LedgerStreamStores(str(tmp_path))
    ledger_stream.run_ledger_stream(spark, str(tmp_path / "src"), out, "2023-01-01", "2023-12-01")
    assert ledger_stream.read_silver(spark, out).count() == 3
    assert batches(tmp_path, "ledger") == ["0"]
    assert sorted((r.loan_id, r.label) for r in ledger_stream.read_labels(spark, out).collect()) == [("L0", 0), ("L1", 0), ("L2", 0)]


def test_waiting_files_are_counted_at_once(spark, tmp_path):
    three_files(spark, schemas.LOAN_DAILY, str(tmp_path / "src"))
    counts = ledger_stream.run_arrival_counts(spark, str(tmp_path / "src"), str(tmp_path))
    assert [tuple(r) for r in counts.collect()] == [(D(2023, 7, 1), 3, 0)]
    assert batches(tmp_path, "arrivals") == ["0"]


def test_waiting_clickstream_files_are_merged_at_once(spark, tmp_path):
    three_files(spark, schemas.CLICKSTREAM, str(tmp_path / "src"))
    latest = click_stream.run_latest_clickstream(
        spark, str(tmp_path / "src"), click_stream.LatestClickstreamStores(str(tmp_path)))
    assert sorted(r.Customer_ID for r in latest.collect()) == ["C0", "C1", "C2"]
    assert batches(tmp_path, "clickstream") == ["0"]


def test_waiting_landing_files_are_ingested_at_once(spark, tmp_path):
    for i in range(101):  # made-up landed files
        (tmp_path / "landing" / str(i)).mkdir(parents=True)
        (tmp_path / "landing" / str(i) / "notes.csv").write_text(f"Customer_ID,note\nC{i},hello\n")
    counts = landing_stream.run_landing_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert [tuple(r) for r in counts.collect()] == [("notes", 101)]
    assert batches(tmp_path / "out", "landing") == ["0"]
