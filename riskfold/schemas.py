"""Declared schemas and rule tables of the credit-risk data.

Every table is read with a declared schema so no job infers types, and every
layer is written with the types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw loan ledger: one row per loan per monthly snapshot, in arrival order.
LOAN_DAILY = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("loan_start_date", T.DateType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("installment_num", T.IntegerType()),
    T.StructField("loan_amt", T.DoubleType()),
    T.StructField("due_amt", T.DoubleType()),
    T.StructField("paid_amt", T.DoubleType()),
    T.StructField("overdue_amt", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LEDGER_KEY = ["loan_id", "snapshot_date"]
LEDGER_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

# Money in the silver ledger is exact: two decimals, half away from zero.
MONEY = T.DecimalType(18, 2)

SILVER_LEDGER = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("loan_start_date", T.DateType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("installment_num", T.IntegerType()),
    T.StructField("loan_amt", MONEY),
    T.StructField("due_amt", MONEY),
    T.StructField("paid_amt", MONEY),
    T.StructField("overdue_amt", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("mob", T.IntegerType()),
    T.StructField("installments_missed", T.IntegerType()),
    T.StructField("first_missed_date", T.DateType()),
    T.StructField("dpd", T.IntegerType()),
])

LABEL_STORE = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("label_def", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

# Raw customer attributes: everything but the date arrives as typed text.
CUST_ATTRIBUTES = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.StringType()),
    T.StructField("SSN", T.StringType()),
    T.StructField("Occupation", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

CLEAN_ATTRIBUTES = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Occupation", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

# Raw customer financials, in stored column order.
FINANCIAL_TEXT_COLUMNS = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount",
    "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance",
]
CUST_FINANCIALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in FINANCIAL_TEXT_COLUMNS]
    + [T.StructField("snapshot_date", T.DateType())]
)

# Whole amounts: trailing junk removed, rounded to a whole number, row kept.
WHOLE_AMOUNT_COLUMNS = ["Annual_Income", "Monthly_Inhand_Salary"]

# Counts and their inclusive upper bounds; a row outside [0, bound] is dropped.
COUNT_BOUNDS = {
    "Num_of_Loan": 10,
    "Interest_Rate": 50,
    "Num_Credit_Card": 20,
    "Num_Bank_Accounts": 20,
    "Delay_from_due_date": 365,
    "Num_of_Delayed_Payment": 50,
    "Num_Credit_Inquiries": 50,
}

# Amounts: junk stripped at both ends, rounded to cents; unparsable drops the row.
AMOUNT_COLUMNS = [
    "Changed_Credit_Limit", "Outstanding_Debt", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance", "Credit_Utilization_Ratio",
]

# Amounts that are stored as whole numbers after rounding to cents (truncated).
TRUNCATED_AMOUNT_COLUMNS = ["Changed_Credit_Limit"]

# Categories that must be present; values not starting with a letter become 'Unknown'.
REQUIRED_CATEGORY_COLUMNS = ["Credit_Mix", "Payment_Behaviour"]

# The order in which financial cleaning rules are checked, to name the first failure.
FINANCIAL_RULE_ORDER = (
    list(COUNT_BOUNDS) + AMOUNT_COLUMNS + REQUIRED_CATEGORY_COLUMNS
)

CLEAN_FINANCIALS = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Annual_Income", T.DoubleType()),
    T.StructField("Monthly_Inhand_Salary", T.DoubleType()),
    T.StructField("Num_Bank_Accounts", T.IntegerType()),
    T.StructField("Num_Credit_Card", T.IntegerType()),
    T.StructField("Interest_Rate", T.IntegerType()),
    T.StructField("Num_of_Loan", T.IntegerType()),
    T.StructField("Delay_from_due_date", T.IntegerType()),
    T.StructField("Num_of_Delayed_Payment", T.IntegerType()),
    T.StructField("Changed_Credit_Limit", T.IntegerType()),
    T.StructField("Num_Credit_Inquiries", T.IntegerType()),
    T.StructField("Credit_Mix", T.StringType()),
    T.StructField("Outstanding_Debt", T.DoubleType()),
    T.StructField("Credit_Utilization_Ratio", T.DoubleType()),
    T.StructField("Payment_of_Min_Amount", T.StringType()),
    T.StructField("Total_EMI_per_month", T.DoubleType()),
    T.StructField("Amount_invested_monthly", T.DoubleType()),
    T.StructField("Payment_Behaviour", T.StringType()),
    T.StructField("Monthly_Balance", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("Credit_History_Age_Num", T.IntegerType()),
])

FEATURE_COLUMNS = [f"fe_{i}" for i in range(1, 21)]

CLICKSTREAM = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
    + [T.StructField("Customer_ID", T.StringType()), T.StructField("snapshot_date", T.DateType())]
)

# Category columns encoded as integer codes, per cleaned table.
FINANCIAL_CATEGORY_COLUMNS = ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
ATTRIBUTE_CATEGORY_COLUMNS = ["Occupation"]

VOCABULARY = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("rows", T.LongType()),
])


def _encoded(schema: T.StructType, columns: list[str]) -> list[T.StructField]:
    return [
        T.StructField(f.name, T.IntegerType()) if f.name in columns else f
        for f in schema.fields
    ]


ENCODED_FINANCIALS = T.StructType(_encoded(CLEAN_FINANCIALS, FINANCIAL_CATEGORY_COLUMNS))

FEATURE_STORE = T.StructType(
    [T.StructField("Customer_ID", T.StringType()), T.StructField("snapshot_date", T.DateType())]
    + [f for f in ENCODED_FINANCIALS.fields if f.name not in ("Customer_ID", "snapshot_date")]
    + [T.StructField("Age", T.IntegerType()), T.StructField("Occupation", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
)

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Table name -> declared schema, for reading the raw tables.
RAW_TABLES = {
    "loan_daily": LOAN_DAILY,
    "cust_attributes": CUST_ATTRIBUTES,
    "cust_financials": CUST_FINANCIALS,
    "clickstream_features": CLICKSTREAM,
    "landing_lines": LANDING_LINES,
}

# Landed file stems and the raw table each one carries.
STEM_TABLES = {
    "features_attributes": "cust_attributes",
    "features_financials": "cust_financials",
    "feature_clickstream": "clickstream_features",
}
