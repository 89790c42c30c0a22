"""Customer keys as people write them, their repair, and whose retention period has ended."""

from __future__ import annotations

import datetime as dt
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.hot_keys import heavy_keys, spread_join


def customer_key(c: Column | str) -> Column:
    """The key without outer white space and in lower case, so that one customer's spellings are equal."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^[ \t-\r]+|[ \t-\r]+$", ""))


def expired_customers(ledger: DataFrame, keep_from: str | dt.date) -> DataFrame:
    """(customer_key): customers of the ledger with no row dated at or after ``keep_from``.

    Customers that the ledger does not know have no end of retention and are not listed.
    """
    return ledger.where("Customer_ID IS NOT NULL").groupBy(customer_key("Customer_ID").alias("customer_key")).agg(
        F.max("snapshot_date").alias("last")).where(F.col("last") < F.lit(keep_from).cast("date")).select("customer_key")


def borrower_key(c: Column | str) -> Column:
    """The key without outer spaces, tabs and line breaks and with ASCII letters in lower case; NULL if nothing is left."""
    trimmed = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r\n"))
    return F.nullif(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def key_spellings(ledger: DataFrame, customer_tables: Sequence[DataFrame]) -> DataFrame:
    """(borrower_key, spelling): the text under which each key appears most often.

    The customer tables decide together; the ledger does for keys that they lack. Ties go to the first text in
    binary order.
    """
    texts = ledger.select("Customer_ID", F.lit(0).alias("listed"))
    for table in customer_tables:
        texts = texts.unionAll(table.select("Customer_ID", F.lit(1)))
    counts = texts.groupBy("Customer_ID").agg(F.sum("listed").alias("listed"), F.count(F.lit(1)).alias("rows"))
    rows = F.when(F.col("listed") > 0, F.col("listed")).otherwise(F.col("rows"))
    best = F.min(F.struct(F.col("listed") == 0, -rows, "Customer_ID"))
    return counts.groupBy(borrower_key("Customer_ID").alias("borrower_key")).agg(best["Customer_ID"].alias("spelling")).where(
        "borrower_key IS NOT NULL")


def repair_keys(ledger: DataFrame, customer_tables: Sequence[DataFrame]) -> DataFrame:
    """Every ledger row with the common spelling of its borrower's key, and what was done to it as ``repair``.

    A row without a key takes that of the loan's other rows if these agree ('filled') and has none otherwise
    ('unresolved'). Other keys are 'respelt' or left as they are ('none'). Loans whose rows name different
    borrowers are never merged. Borrowers with a large part of the ledger are spread over several tasks.
    """
    keyed = ledger.withColumn("borrower_key", borrower_key("Customer_ID"))
    known, missing = keyed.where("borrower_key IS NOT NULL"), keyed.where("borrower_key IS NULL")
    owners = known.groupBy("loan_id").agg(F.min("borrower_key").alias("borrower_key"), F.max("borrower_key").alias("other")).where(
        "borrower_key = other").drop("other")
    found = missing.drop("borrower_key").join(owners, "loan_id", "left")
    named = spread_join(
        known.withColumn("had_key", F.lit(True)).unionByName(found.withColumn("had_key", F.lit(False))),
        key_spellings(ledger, customer_tables), ["borrower_key"], heavy_keys(keyed, ["borrower_key"]))
    repair = F.when(~F.col("had_key"), F.when(F.col("spelling").isNull(), "unresolved").otherwise("filled")).when(
        F.col("spelling") != F.col("Customer_ID"), "respelt").otherwise("none")
    return named.withColumn("repair", repair).withColumn("Customer_ID", F.col("spelling")).select(*ledger.columns, "repair")
