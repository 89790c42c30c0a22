"""Cleaning of the customer-feature tables.

Each cleaner is a filter and a projection built from one set of rules: kept
rows pass every rule, and the rejected rows (with the first rule broken) come
from the same rules, so cleaning and quarantine never disagree. Both are
narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.functions import parsing

def _first_broken(checks: list[tuple[str, F.Column, F.Column]]) -> tuple[F.Column, F.Column]:
    """(rule, raw_value) of the first failing check; NULL rule when all pass.

    ``checks`` holds (name, passes, raw text); ``passes`` is never NULL.
    """
    rule = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for name, passes, raw_value in reversed(checks):
        rule = F.when(~passes, F.lit(name)).otherwise(rule)
        raw = F.when(~passes, raw_value.cast("string")).otherwise(raw)
    return rule, raw


def _all_pass(checks: list[tuple[str, F.Column, F.Column]]) -> F.Column:
    out = F.lit(True)
    for _, passes, _ in checks:
        out = out & passes
    return out


def _within(v: F.Column, low: int, high: int | None = None) -> F.Column:
    """True when ``v`` is present and inside [low, high]; never NULL."""
    cond = v >= low if high is None else v.between(low, high)
    return F.coalesce(cond, F.lit(False))


def _attribute_parts(raw: DataFrame) -> tuple[dict[str, F.Column], list]:
    age = parsing.parse_age("Age")
    outputs = {
        "Customer_ID": F.col("Customer_ID"),
        "Age": age,
        "Occupation": parsing.category_or_unknown("Occupation"),
        "snapshot_date": F.col("snapshot_date"),
    }
    checks = [("Age", _within(age, 0, 130), F.col("Age"))]
    return outputs, checks


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Parse age (0 to 130), normalise occupation, drop Name and SSN."""
    outputs, checks = _attribute_parts(raw)
    return raw.where(_all_pass(checks)).select(
        *[outputs[f.name].cast(f.dataType).alias(f.name) for f in schemas.CLEAN_ATTRIBUTES.fields]
    )


def _financial_parts(raw: DataFrame) -> tuple[dict[str, F.Column], list]:
    parsed: dict[str, F.Column] = {}
    checks: list[tuple[str, F.Column, F.Column]] = []
    for c in schemas.WHOLE_AMOUNT_COLUMNS:
        parsed[c] = parsing.parse_whole_amount(c)
    for c, bound in schemas.COUNT_BOUNDS.items():
        parsed[c] = parsing.parse_count(c)
        checks.append((c, _within(parsed[c], 0, bound), F.col(c)))
    for c in schemas.AMOUNT_COLUMNS:
        amount = parsing.parse_amount(c)
        checks.append((c, _within(amount, 0), F.col(c)))
        parsed[c] = amount.try_cast("int") if c in schemas.TRUNCATED_AMOUNT_COLUMNS else amount
    for c in schemas.REQUIRED_CATEGORY_COLUMNS:
        parsed[c] = parsing.category_or_unknown(c)
        checks.append((c, F.col(c).isNotNull(), F.col(c)))
    parsed["Credit_History_Age_Num"] = parsing.duration_to_days("Credit_History_Age")
    outputs = {f.name: parsed.get(f.name, F.col(f.name)) for f in schemas.CLEAN_FINANCIALS.fields}
    return outputs, checks


def clean_financials(raw: DataFrame) -> DataFrame:
    """Parse dirty numbers, bound counts, credit history in days, normalise categories.

    A row must pass every dropping rule: counts within their bounds, amounts
    parsable, Credit_Mix and Payment_Behaviour present. Each rule refers to
    its parsed value once, so the filter parses every column at most once.
    """
    outputs, checks = _financial_parts(raw)
    return raw.where(_all_pass(checks)).select(
        *[outputs[f.name].cast(f.dataType).alias(f.name) for f in schemas.CLEAN_FINANCIALS.fields]
    )


def rejected_rows(raw_attributes: DataFrame, raw_financials: DataFrame) -> DataFrame:
    """Rows the two cleaners drop, with the first rule each breaks and its raw text."""
    def rejects(raw: DataFrame, parts, source: str) -> DataFrame:
        _, checks = parts(raw)
        rule, raw_value = _first_broken(checks)
        return raw.where(~_all_pass(checks)).select(
            F.lit(source).alias("source"),
            "Customer_ID",
            "snapshot_date",
            rule.alias("rule"),
            raw_value.alias("raw_value"),
        )

    return rejects(raw_attributes, _attribute_parts, "features_attributes").unionByName(
        rejects(raw_financials, _financial_parts, "features_financials")
    )


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with NULL in any of the required columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_range(df: DataFrame, bounds: dict[str, tuple[float, float | None]]) -> DataFrame:
    """Drop rows outside inclusive bounds (no clipping); an upper bound of None is open."""
    cond = F.lit(True)
    for c, (low, high) in bounds.items():
        cond = cond & _within(F.col(c), low, high)
    return df.where(cond)


def enforce_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast the listed columns in place; other columns pass unchanged.

    Bad text gives NULL instead of failing (also under ANSI mode). Text bound
    for an integral type goes through an exact decimal first, so '3.0' gives
    3 and '3.9' truncates to 3, as a plain cast of a number would. A listed
    column missing from ``df`` is an error.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

    def cast(name: str) -> F.Column:
        target = types[name]
        col = F.col(name)
        if isinstance(target, integral) and isinstance(df.schema[name].dataType, T.StringType):
            return F.trim(col).try_cast("decimal(38,10)").try_cast(target).alias(name)
        return col.try_cast(target).alias(name)

    return df.select(*[cast(c) if c in types else F.col(c) for c in df.columns])


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Declared types for the clickstream history; drops nothing, keeps negatives."""
    return raw.select(
        *[F.col(c).try_cast(f.dataType).alias(c) for c, f in
          ((f.name, f) for f in schemas.CLICKSTREAM.fields)]
    )
