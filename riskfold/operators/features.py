"""Customer features: latest clickstream, history aggregates, the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.functions import calendar
from riskfold.operators import encoding
from riskfold.operators.latest import latest_per_key

FE = schemas.FEATURE_COLUMNS
CLICK_COLUMNS = [f.name for f in schemas.CLICKSTREAM.fields]


def latest_clickstream(clicks: DataFrame) -> DataFrame:
    """Each customer's newest clickstream row (NULL dates oldest; ties by fe_1..fe_20)."""
    return latest_per_key(clicks, ["Customer_ID"], ["snapshot_date"] + FE).select(*CLICK_COLUMNS)


def clickstream_totals(clicks: DataFrame) -> DataFrame:
    """Sum of every feature per customer over the whole history, as bigint."""
    return clicks.groupBy("Customer_ID").agg(*[F.sum(c).cast("bigint").alias(c) for c in FE])


def monthly_means(clicks: DataFrame) -> DataFrame:
    """Mean of each feature per customer and snapshot date (NULL dates left out)."""
    return (
        clicks.where(F.col("snapshot_date").isNotNull())
        .groupBy("Customer_ID", "snapshot_date")
        .agg(*[F.avg(c).alias(c) for c in FE])
    )


def rolling_means(clicks: DataFrame, months: int = 3) -> DataFrame:
    """Mean of a customer's monthly means over the current and previous months.

    Months without rows are skipped, not counted as zero. The window runs
    over monthly aggregates, at most one row per customer and month.
    """
    means = monthly_means(clicks).withColumn("_m", calendar.month_index("snapshot_date"))
    w = Window.partitionBy("Customer_ID").orderBy("_m").rangeBetween(-(months - 1), 0)
    return means.select("Customer_ID", "snapshot_date", *[F.avg(c).over(w).alias(f"roll_{c}") for c in FE])


def month_deltas(clicks: DataFrame) -> DataFrame:
    """Change of each monthly mean from the calendar month before, when it has rows."""
    means = monthly_means(clicks).withColumn("_m", calendar.month_index("snapshot_date"))
    w = Window.partitionBy("Customer_ID").orderBy("_m")
    lagged = means.select(
        "Customer_ID", "snapshot_date", "_m", F.lag("_m").over(w).alias("_prev_m"),
        *FE, *[F.lag(c).over(w).alias(f"_prev_{c}") for c in FE],
    )
    return lagged.where(F.col("_prev_m") == F.col("_m") - 1).select(
        "Customer_ID", "snapshot_date", *[(F.col(c) - F.col(f"_prev_{c}")).alias(f"delta_{c}") for c in FE]
    )


def monthly_profile(clicks: DataFrame) -> DataFrame:
    """Rows, distinct customers and mean of each feature per snapshot date."""
    return (
        clicks.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Customer_ID").alias("customers"),
            *[F.avg(c).alias(f"avg_{c}") for c in FE],
        )
    )


def fit_feature_vocabulary(clean_fin: DataFrame, clean_attr: DataFrame) -> DataFrame:
    """Vocabulary of the four encoded category columns over the cleaned tables."""
    values = encoding.category_values(clean_fin, schemas.FINANCIAL_CATEGORY_COLUMNS).unionByName(
        encoding.category_values(clean_attr, schemas.ATTRIBUTE_CATEGORY_COLUMNS)
    )
    return encoding.fit_vocabulary(values)


def feature_store(
    clean_fin: DataFrame, clean_attr: DataFrame, latest_click: DataFrame, vocabulary: DataFrame,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """The 43-column customer feature store.

    Categories are encoded with codes fitted on the cleaned tables before the
    join, so a customer missing from a side has NULL codes there. Then a full
    outer join on exact Customer_ID: repeated keys multiply, every key of any
    input appears, and snapshot_date is the financials' date.
    """
    if sizes is None:
        sizes = encoding.vocabulary_sizes(vocabulary)
    fin = encoding.encode(clean_fin, vocabulary, schemas.FINANCIAL_CATEGORY_COLUMNS, sizes)
    attr = encoding.encode(clean_attr, vocabulary, schemas.ATTRIBUTE_CATEGORY_COLUMNS, sizes).drop(
        "snapshot_date"
    )
    click = latest_click.drop("snapshot_date")
    joined = fin.join(attr, "Customer_ID", "full").join(click, "Customer_ID", "full")
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURE_STORE.fields])


def key_duplicates(clean_fin: DataFrame, clean_attr: DataFrame, latest_click: DataFrame) -> DataFrame:
    """Customers with more than one feature-store row and the input counts behind it.

    Store rows per customer are the product of the three inputs' row counts
    (each at least 1), so the store itself is never materialised.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias(name))

    joined = (
        counts(clean_fin, "financials_rows")
        .join(counts(clean_attr, "attributes_rows"), "Customer_ID", "full")
        .join(counts(latest_click, "clickstream_rows"), "Customer_ID", "full")
    )
    cols = ["financials_rows", "attributes_rows", "clickstream_rows"]
    filled = joined.select("Customer_ID", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    store = F.lit(1).cast("bigint")
    for c in cols:
        store = store * F.greatest(F.col(c), F.lit(1))
    return filled.select("Customer_ID", store.alias("store_rows"), *cols).where(F.col("store_rows") > 1)


def future_clickstream(clean_fin: DataFrame, latest_click: DataFrame) -> DataFrame:
    """Financial rows whose customer's latest clickstream is dated after them."""
    click = latest_click.where(F.col("snapshot_date").isNotNull()).select(
        "Customer_ID", F.col("snapshot_date").alias("clickstream_date")
    )
    fin = clean_fin.select("Customer_ID", F.col("snapshot_date").alias("financials_date"))
    return (
        fin.join(click, "Customer_ID")
        .where(F.col("clickstream_date") > F.col("financials_date"))
        .select(
            "Customer_ID", "financials_date", "clickstream_date",
            (calendar.month_index("clickstream_date") - calendar.month_index("financials_date"))
            .cast("int").alias("months_ahead"),
        )
    )
