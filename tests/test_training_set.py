"""The point-in-time training set: one read of each input, and nothing from after the label."""

import os

from pyspark.sql import functions as F

from riskfold.jobs import features, ledger
from riskfold.operators import cleaning
from riskfold.plans.training_set import training_set
from riskfold.sources import tables

CATEGORIES = {"Credit_Mix": "financials_date", "Payment_of_Min_Amount": "financials_date",
              "Payment_Behaviour": "financials_date", "Occupation": "attributes_date"}


def inputs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (ledger.label_rows(spark, folder), cleaning.clean_financials(tables.cust_financials(spark, folder)),
            cleaning.clean_attributes(tables.cust_attributes(spark, folder)),
            cleaning.clean_clickstream(tables.clickstream_features(spark, folder)))


def test_rows_follow_from_what_was_known(spark):
    labels, fin, attr, clicks = inputs(spark)
    rows = training_set(spark, labels, fin, attr, clicks).collect()
    assert len(rows) == labels.count()
    facts = {"financials_date": fin.collect(), "attributes_date": attr.collect(), "clickstream_date": clicks.collect()}
    by_customer = {}
    for date, found in facts.items():
        for f in found:
            by_customer.setdefault((date, f.Customer_ID), []).append(f)
    codes, known = {}, 0
    for row in rows:
        for date in facts:
            dated = [f.snapshot_date for f in by_customer.get((date, row.Customer_ID), []) if f.snapshot_date
                     and f.snapshot_date <= row.snapshot_date]
            assert row[date] == max(dated, default=None)
            known += bool(dated)
        for column, date in CATEGORIES.items():
            if (column, row.snapshot_date) not in codes:
                values = [f[column] for f in facts[date] if f.snapshot_date <= row.snapshot_date and f[column] is not None]
                codes[column, row.snapshot_date] = sorted(set(values), key=lambda v: (-values.count(v), v.encode()))
            order = codes[column, row.snapshot_date]
            newest = {f[column] for f in by_customer.get((date, row.Customer_ID), []) if f.snapshot_date == row[date]}
            allowed = {order.index(v) if v in order else len(order) for v in newest} if row[date] else {None}
            assert row[column] in allowed
    assert known > 20


def test_later_rows_change_nothing(spark):
    labels, fin, attr, clicks = inputs(spark)
    past = lambda df: df.where(F.col("snapshot_date") <= F.lit("2024-03-01").cast("date"))
    whole = past(training_set(spark, labels, fin, attr, clicks)).collect()
    cut = training_set(spark, past(labels), past(fin), past(attr), past(clicks)).collect()
    assert sorted(map(str, whole)) == sorted(map(str, cut)) and cut


def test_each_input_is_read_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plan = features.point_in_time_training_set(spark, folder)._jdf.queryExecution().executedPlan().toString()
    reads = [line for line in plan.splitlines() if "FileScan" in line and folder in line]
    assert len(reads) == 1 and "clickstream" in reads[0]  # the other inputs were read when they were cleaned
