"""Check SQL (DuckDB dialect) for the feature jobs: what each job returns, used by the tests.

The cleaning rules are written once as SQL expression templates and composed
into CTEs; every constant is one complete query over the raw tables.
"""

from riskfold import schemas
from riskfold.jobs.ledger_sql import LABELS_CTE

_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_NUMBER}) THEN CAST({x} AS DECIMAL(38,18)) END)"


def _strip_tail(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]+$', '', 'g')"


def _strip_both(c: str) -> str:
    return f"regexp_replace({_strip_tail(c)}, '^[^0-9]+', '', 'g')"


def _whole(c: str) -> str:
    return f"CAST(round({_num(_strip_tail(c))}, 0) AS DOUBLE)"


def _count(c: str) -> str:
    kept = f"regexp_replace({c}, '[^0-9.]+', '', 'g')"
    return f"TRY_CAST(round({_num(kept)}, 0) AS INTEGER)"


def _amount(c: str) -> str:
    return f"CAST(round({_num(_strip_both(c))}, 2) AS DOUBLE)"


def _truncated(c: str) -> str:
    return f"TRY_CAST(trunc(round({_num(_strip_both(c))}, 2)) AS INTEGER)"


def _category(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[A-Za-z]') THEN {c} ELSE 'Unknown' END)"


def _days(c: str) -> str:
    y = f"coalesce(TRY_CAST(regexp_extract({c}, '(?i)(\\d+)\\s*year', 1) AS BIGINT), 0)"
    m = f"coalesce(TRY_CAST(regexp_extract({c}, '(?i)(\\d+)\\s*month', 1) AS BIGINT), 0)"
    return f"coalesce(TRY_CAST({y} * 365 + {m} * 30 AS INTEGER), 0)"


_AGE_DIGITS = "regexp_replace(Age, '[^0-9]', '', 'g')"
_AGE = (
    f"(CASE WHEN {_AGE_DIGITS} = '' THEN NULL WHEN length(ltrim({_AGE_DIGITS}, '0')) > 9 THEN NULL "
    f"ELSE CAST(CAST({_AGE_DIGITS} AS DECIMAL(38,0)) AS INTEGER) END)"
)
_AGE_BAD = f"(Age IS NULL OR {_AGE} IS NULL OR {_AGE} > 130)"

CLEAN_ATTRIBUTES_SELECT = f"""
SELECT Customer_ID, {_AGE} AS Age, {_category('Occupation')} AS Occupation, snapshot_date
FROM cust_attributes WHERE NOT {_AGE_BAD}
"""

_FIN_EXPR = {c: _whole(c) for c in schemas.WHOLE_AMOUNT_COLUMNS}
_FIN_EXPR.update({c: _count(c) for c in schemas.COUNT_BOUNDS})
_FIN_EXPR.update({c: _amount(c) for c in schemas.AMOUNT_COLUMNS})
_FIN_EXPR.update({c: _truncated(c) for c in schemas.TRUNCATED_AMOUNT_COLUMNS})
_FIN_EXPR.update({c: _category(c) for c in schemas.REQUIRED_CATEGORY_COLUMNS})
_FIN_EXPR["Credit_History_Age_Num"] = _days("Credit_History_Age")

_FIN_FAIL = {c: f"({_count(c)} IS NULL OR {_count(c)} < 0 OR {_count(c)} > {b})"
             for c, b in schemas.COUNT_BOUNDS.items()}
_FIN_FAIL.update({c: f"({_amount(c)} IS NULL)" for c in schemas.AMOUNT_COLUMNS})
_FIN_FAIL.update({c: f"({c} IS NULL)" for c in schemas.REQUIRED_CATEGORY_COLUMNS})

CLEAN_FINANCIALS_SELECT = (
    "SELECT "
    + ", ".join(f"{_FIN_EXPR.get(f.name, f.name)} AS {f.name}" for f in schemas.CLEAN_FINANCIALS.fields)
    + " FROM cust_financials WHERE NOT ("
    + " OR ".join(_FIN_FAIL[c] for c in schemas.FINANCIAL_RULE_ORDER)
    + ")"
)

CLEAN_ATTRIBUTES_SQL = CLEAN_ATTRIBUTES_SELECT
CLEAN_FINANCIALS_SQL = CLEAN_FINANCIALS_SELECT

_FE = schemas.FEATURE_COLUMNS
_FE_LIST = ", ".join(_FE)

CLEAN_CLICKSTREAM_SQL = f"SELECT {_FE_LIST}, Customer_ID, snapshot_date FROM clickstream_features"

LATEST_CLICKSTREAM_SELECT = f"""
SELECT {_FE_LIST}, Customer_ID, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in _FE)}) AS rn
  FROM clickstream_features) WHERE rn = 1
"""
LATEST_CLICKSTREAM_SQL = LATEST_CLICKSTREAM_SELECT

CLICKSTREAM_TOTALS_SQL = (
    "SELECT Customer_ID, " + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _FE)
    + " FROM clickstream_features GROUP BY Customer_ID"
)

_MONTHLY_MEANS = (
    "SELECT Customer_ID, snapshot_date, year(snapshot_date) * 12 + month(snapshot_date) AS mi, "
    + ", ".join(f"avg({c}) AS {c}" for c in _FE)
    + " FROM clickstream_features WHERE snapshot_date IS NOT NULL GROUP BY Customer_ID, snapshot_date"
)

CLICKSTREAM_ROLLING_MEANS_SQL = (
    f"WITH m AS ({_MONTHLY_MEANS}) SELECT Customer_ID, snapshot_date, "
    + ", ".join(
        f"avg({c}) OVER (PARTITION BY Customer_ID ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_{c}"
        for c in _FE
    )
    + " FROM m"
)

CLICKSTREAM_MONTH_DELTAS_SQL = (
    f"WITH m AS ({_MONTHLY_MEANS}) SELECT cur.Customer_ID, cur.snapshot_date, "
    + ", ".join(f"cur.{c} - prev.{c} AS delta_{c}" for c in _FE)
    + " FROM m cur JOIN m prev ON prev.Customer_ID = cur.Customer_ID AND prev.mi = cur.mi - 1"
)

CLICKSTREAM_MONTHLY_PROFILE_SQL = (
    "SELECT snapshot_date, count(*) AS rows, count(DISTINCT Customer_ID) AS customers, "
    + ", ".join(f"avg({c}) AS avg_{c}" for c in _FE)
    + " FROM clickstream_features WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date"
)

_CLEAN_CTE = f"WITH fin AS ({CLEAN_FINANCIALS_SELECT}), attr AS ({CLEAN_ATTRIBUTES_SELECT})"

_VOCAB_CTES = """
vals AS (
  SELECT 'Credit_Mix' AS column_name, Credit_Mix AS value FROM fin
  UNION ALL SELECT 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM fin
  UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour FROM fin
  UNION ALL SELECT 'Occupation', Occupation FROM attr
), cnt AS (
  SELECT column_name, value, count(*) AS rows FROM vals WHERE value IS NOT NULL GROUP BY column_name, value
), vocab AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS code, rows
  FROM cnt
), sizes AS (SELECT column_name, CAST(count(*) AS INTEGER) AS size FROM vocab GROUP BY column_name)
"""

CATEGORY_VOCABULARY_SQL = f"{_CLEAN_CTE}, {_VOCAB_CTES} SELECT * FROM vocab"


def _code(table: str, c: str) -> str:
    return (
        f"coalesce((SELECT v.code FROM vocab v WHERE v.column_name = '{c}' AND v.value = {table}.{c}), "
        f"(SELECT s.size FROM sizes s WHERE s.column_name = '{c}'), 0)"
    )


_FIN_ENCODED = (
    "SELECT "
    + ", ".join(
        f"{_code('fin', f.name)} AS {f.name}" if f.name in schemas.FINANCIAL_CATEGORY_COLUMNS else f"fin.{f.name}"
        for f in schemas.CLEAN_FINANCIALS.fields
    )
    + " FROM fin"
)

ENCODE_FINANCIAL_CATEGORIES_SQL = f"{_CLEAN_CTE}, {_VOCAB_CTES} {_FIN_ENCODED}"

_STORE_CTES = f"""{_CLEAN_CTE}, {_VOCAB_CTES},
fin_enc AS ({_FIN_ENCODED}),
attr_enc AS (SELECT Customer_ID, Age, {_code('attr', 'Occupation')} AS Occupation FROM attr),
click AS ({LATEST_CLICKSTREAM_SELECT}),
store AS (
  SELECT {', '.join(f.name for f in schemas.FEATURE_STORE.fields)}
  FROM fin_enc FULL OUTER JOIN attr_enc USING (Customer_ID)
       FULL OUTER JOIN (SELECT * EXCLUDE (snapshot_date) FROM click) c USING (Customer_ID)
)
"""

FEATURE_STORE_BUILD_SQL = f"{_STORE_CTES} SELECT * FROM store"
FEATURE_CSV_EXPORT_SQL = FEATURE_STORE_BUILD_SQL

SILVER_FEATURE_TABLES_SQL = f"""{_CLEAN_CTE}
SELECT 'features_attributes' AS table_name, count(*) AS rows FROM attr
UNION ALL SELECT 'features_financials', count(*) FROM fin
UNION ALL SELECT 'feature_clickstream', count(*) FROM clickstream_features
UNION ALL SELECT 'feature_clickstream_last', count(DISTINCT Customer_ID) FROM clickstream_features
"""

FEATURE_STORE_KEY_DUPLICATES_SQL = f"""{_CLEAN_CTE},
f AS (SELECT Customer_ID, count(*) AS n FROM fin GROUP BY 1),
a AS (SELECT Customer_ID, count(*) AS n FROM attr GROUP BY 1),
c AS (SELECT DISTINCT Customer_ID, 1 AS n FROM clickstream_features),
j AS (SELECT Customer_ID, coalesce(f.n, 0) AS fr, coalesce(a.n, 0) AS ar, coalesce(c.n, 0) AS cr
      FROM f FULL OUTER JOIN a USING (Customer_ID) FULL OUTER JOIN c USING (Customer_ID))
SELECT Customer_ID, CAST(greatest(fr, 1) * greatest(ar, 1) * greatest(cr, 1) AS BIGINT) AS store_rows,
       CAST(fr AS BIGINT) AS financials_rows, CAST(ar AS BIGINT) AS attributes_rows,
       CAST(cr AS BIGINT) AS clickstream_rows
FROM j WHERE greatest(fr, 1) * greatest(ar, 1) * greatest(cr, 1) > 1
"""

FEATURE_LEAKAGE_CHECK_SQL = f"""{_CLEAN_CTE}, click AS ({LATEST_CLICKSTREAM_SELECT})
SELECT fin.Customer_ID, fin.snapshot_date AS financials_date, click.snapshot_date AS clickstream_date,
       CAST((year(click.snapshot_date) * 12 + month(click.snapshot_date))
            - (year(fin.snapshot_date) * 12 + month(fin.snapshot_date)) AS INTEGER) AS months_ahead
FROM fin JOIN click ON click.Customer_ID = fin.Customer_ID
WHERE click.snapshot_date > fin.snapshot_date
"""

ORPHAN_CUSTOMER_KEYS_SQL = """
WITH l AS (SELECT Customer_ID, count(*) AS n FROM loan_daily WHERE Customer_ID IS NOT NULL GROUP BY 1),
j AS (
  SELECT l.Customer_ID,
         l.Customer_ID IN (SELECT Customer_ID FROM cust_attributes) AS in_attributes,
         l.Customer_ID IN (SELECT Customer_ID FROM cust_financials) AS in_financials,
         l.Customer_ID IN (SELECT Customer_ID FROM clickstream_features) AS in_clickstream,
         l.n AS ledger_rows
  FROM l)
SELECT * FROM j WHERE NOT (in_attributes AND in_financials AND in_clickstream)
"""

ATTRIBUTE_PROFILE_UPSERT_SQL = f"""
SELECT Customer_ID, Age, Occupation, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC, Age DESC NULLS LAST,
                               Occupation DESC NULLS LAST) AS rn
  FROM ({CLEAN_ATTRIBUTES_SELECT})) WHERE rn = 1
"""

_REJECT_FIN = " ".join(
    f"WHEN {_FIN_FAIL[c]} THEN '{c}'" for c in schemas.FINANCIAL_RULE_ORDER
)
_REJECT_RAW = " ".join(
    f"WHEN {_FIN_FAIL[c]} THEN CAST({c} AS VARCHAR)" for c in schemas.FINANCIAL_RULE_ORDER
)

REJECTED_FEATURE_ROWS_SQL = f"""
SELECT 'features_attributes' AS source, Customer_ID, snapshot_date, 'Age' AS rule, Age AS raw_value
FROM cust_attributes WHERE {_AGE_BAD}
UNION ALL
SELECT 'features_financials', Customer_ID, snapshot_date, CASE {_REJECT_FIN} END, CASE {_REJECT_RAW} END
FROM cust_financials WHERE ({' OR '.join(_FIN_FAIL[c] for c in schemas.FINANCIAL_RULE_ORDER)})
"""

_DATED_VALUES = """
dated AS (
  SELECT 'Credit_Mix' AS column_name, Credit_Mix AS value, snapshot_date FROM fin
  UNION ALL SELECT 'Payment_of_Min_Amount', Payment_of_Min_Amount, snapshot_date FROM fin
  UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour, snapshot_date FROM fin
  UNION ALL SELECT 'Occupation', Occupation, snapshot_date FROM attr
)
"""

POPULATION_STABILITY_INDEX_SQL = f"""{_CLEAN_CTE}, {_DATED_VALUES},
base AS (SELECT column_name, value, count(*) AS n FROM dated WHERE year(snapshot_date) = 2023 GROUP BY ALL),
bt AS (SELECT column_name, sum(n) AS tot FROM base GROUP BY 1),
q AS (SELECT b.column_name, b.value, greatest(b.n / bt.tot, 0.0001) AS q FROM base b JOIN bt USING (column_name)),
mon AS (SELECT column_name, snapshot_date, value, count(*) AS n FROM dated WHERE year(snapshot_date) = 2024 GROUP BY ALL),
mt AS (SELECT column_name, snapshot_date, sum(n) AS tot FROM mon GROUP BY ALL),
p AS (SELECT m.column_name, m.snapshot_date, m.value, greatest(m.n / mt.tot, 0.0001) AS p
      FROM mon m JOIN mt USING (column_name, snapshot_date)),
grid AS (SELECT mt.column_name, mt.snapshot_date, q.value FROM mt JOIN q USING (column_name)
         UNION SELECT column_name, snapshot_date, value FROM p)
SELECT g.column_name, g.snapshot_date,
       sum((coalesce(p.p, 0.0001) - coalesce(q.q, 0.0001)) * ln(coalesce(p.p, 0.0001) / coalesce(q.q, 0.0001))) AS psi
FROM grid g
LEFT JOIN p ON p.column_name = g.column_name AND p.snapshot_date = g.snapshot_date AND p.value IS NOT DISTINCT FROM g.value
LEFT JOIN q ON q.column_name = g.column_name AND q.value IS NOT DISTINCT FROM g.value
GROUP BY g.column_name, g.snapshot_date
"""

CATEGORY_VOCABULARY_BY_MONTH_SQL = f"""{_CLEAN_CTE}, {_DATED_VALUES},
months AS (SELECT CAST(m AS DATE) AS as_of FROM range(DATE '2023-01-01', DATE '2024-12-02', INTERVAL 1 MONTH) t(m))
SELECT as_of, column_name, value,
       CAST(row_number() OVER (PARTITION BY as_of, column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS code,
       count(*) AS rows
FROM months JOIN dated ON snapshot_date <= as_of WHERE value IS NOT NULL GROUP BY as_of, column_name, value"""

STABLE_VOCABULARY_ENCODE_SQL = f"""{_CLEAN_CTE}, {_DATED_VALUES},
old AS (SELECT column_name, value, count(*) AS rows FROM dated
        WHERE value IS NOT NULL AND snapshot_date < DATE '2024-01-01' GROUP BY ALL),
saved AS (SELECT column_name, value,
                 CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS code
          FROM old),
size AS (SELECT column_name, count(*) AS n FROM saved GROUP BY 1),
newer AS (SELECT column_name, value, count(*) AS rows FROM dated
          WHERE value IS NOT NULL AND snapshot_date >= DATE '2024-01-01'
            AND (column_name, value) NOT IN (SELECT (column_name, value) FROM saved) GROUP BY ALL),
added AS (SELECT n.column_name, n.value,
                 CAST(coalesce(s.n, 0) + row_number() OVER (PARTITION BY n.column_name ORDER BY n.rows DESC, n.value) - 1
                      AS INTEGER) AS code
          FROM newer n LEFT JOIN size s USING (column_name))
SELECT * FROM saved UNION ALL SELECT * FROM added
"""

APPROX_INCOME_EXACT_SQL = f"{_CLEAN_CTE} SELECT Annual_Income FROM fin WHERE Annual_Income IS NOT NULL"

LABEL_FEATURE_COVERAGE_SQL = f"""{LABELS_CTE},
fin AS ({CLEAN_FINANCIALS_SELECT}), attr AS ({CLEAN_ATTRIBUTES_SELECT}),
keys AS (SELECT Customer_ID FROM fin UNION SELECT Customer_ID FROM attr
         UNION SELECT Customer_ID FROM clickstream_features),
clicks AS (SELECT DISTINCT Customer_ID FROM clickstream_features)
SELECT snapshot_date, count(*) AS labelled,
       count(*) FILTER (WHERE Customer_ID IN (SELECT Customer_ID FROM keys)) AS with_features,
       count(*) FILTER (WHERE Customer_ID IN (SELECT Customer_ID FROM clicks)) AS with_clickstream,
       count(*) FILTER (WHERE Customer_ID IN (SELECT Customer_ID FROM keys)) / count(*) AS coverage
FROM labels GROUP BY snapshot_date
"""
