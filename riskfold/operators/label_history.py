"""Which default label was known for each loan at any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.functions import delinquency
from riskfold.operators import ledger as ledger_ops
from riskfold.operators.latest import latest_per_key


def label_history(ledger: DataFrame, start: str | dt.date, end: str | dt.date, dpd: int = 30, mob: int = 6) -> DataFrame:
    """(loan_id, snapshot_date, label, known_from, known_until): each longest period with one known label.

    A loan snapshot's label is known from the arrival of the row that first gives it until a re-sent version
    changes it or moves the loan off ``mob`` months on book; ``known_until`` is NULL if none does. Of versions that
    arrive at the same moment the one that the silver ledger keeps counts. Rows without an arrival time never count.
    """
    arrived = ledger_ops.month_slices(ledger, start, end).where("ingested_at IS NOT NULL")
    versions = latest_per_key(arrived, [*schemas.LEDGER_KEY, "ingested_at"], ledger_ops.VERSION_ORDER)
    states = ledger_ops.with_delinquency(ledger_ops.typed_ledger(versions, ["ingested_at"]), ["ingested_at"])
    label = F.when(F.col("mob") == mob, delinquency.default_label("dpd", dpd))
    by_arrival = Window.partitionBy(*schemas.LEDGER_KEY).orderBy("ingested_at")
    changes = (
        states.select(*schemas.LEDGER_KEY, label.alias("label"), F.col("ingested_at").alias("known_from"), "ingested_at")
        .withColumn("before", F.lag("label").over(by_arrival))
        .where(~F.col("label").eqNullSafe(F.col("before")))
    )
    return changes.withColumn("known_until", F.lead("ingested_at").over(by_arrival)).where("label IS NOT NULL").select(
        *schemas.LEDGER_KEY, "label", "known_from", "known_until")
