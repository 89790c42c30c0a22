"""Check SQL (DuckDB dialect) for the ledger jobs: what each job returns, used by the tests.

Each constant states what its job returns over the raw tables registered as
views under their own names. Shared steps are CTE fragments composed below.
"""

# Ledger rows dated exactly on a month start from 2023-01 through 2024-12.
LANDED_LEDGER_SQL = """
SELECT * FROM loan_daily
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
"""

# Typed silver ledger with delinquency measures, over a relation named `src`.
_SILVER_FROM_SRC = """
typed AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
         CAST(loan_amt AS DECIMAL(18,2)) AS loan_amt, CAST(due_amt AS DECIMAL(18,2)) AS due_amt,
         CAST(paid_amt AS DECIMAL(18,2)) AS paid_amt, CAST(overdue_amt AS DECIMAL(18,2)) AS overdue_amt,
         CAST(balance AS DECIMAL(18,2)) AS balance, snapshot_date
  FROM src
), cents AS (
  SELECT *, CAST(overdue_amt * 100 AS BIGINT) AS o, CAST(due_amt * 100 AS BIGINT) AS d FROM typed
), missed AS (
  SELECT *, CASE WHEN o IS NULL OR d IS NULL OR d = 0 THEN 0
                 ELSE CAST((o - o % d) / d AS BIGINT)
                      + CASE WHEN o % d <> 0 AND (o > 0) = (d > 0) THEN 1 ELSE 0 END END AS m
  FROM cents
), filled AS (
  SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
         coalesce(installment_num, 0) AS installment_num,
         coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
         coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
         coalesce(balance, 0) AS balance, snapshot_date,
         coalesce(installment_num, 0) AS mob, CAST(m AS INTEGER) AS installments_missed
  FROM missed
), silver AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled
), silver_dpd AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date, mob, installments_missed, first_missed_date,
         CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END
              AS INTEGER) AS dpd
  FROM silver
)
"""

# Newest version of each (loan_id, snapshot_date) among rows of `base`.
_LATEST_VERSION = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY
      ingested_at DESC NULLS LAST, overdue_amt DESC NULLS LAST, paid_amt DESC NULLS LAST,
      due_amt DESC NULLS LAST, balance DESC NULLS LAST, Customer_ID DESC NULLS LAST,
      loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST, installment_num DESC NULLS LAST,
      loan_amt DESC NULLS LAST) AS rn
    FROM base) WHERE rn = 1
)
"""

# Silver ledger of landed rows, repeats kept.
SILVER_BACKFILL_CTE = f"WITH src AS ({LANDED_LEDGER_SQL}), {_SILVER_FROM_SRC}"

# Silver ledger with one row per loan snapshot (newest version).
DEDUPLICATED_SILVER_CTE = (
    f"WITH base AS ({LANDED_LEDGER_SQL}), {_LATEST_VERSION}, src AS (SELECT * FROM latest), {_SILVER_FROM_SRC}"
)

LEDGER_MONTH_LANDING_SQL = LANDED_LEDGER_SQL

UNLANDED_LEDGER_ROWS_SQL = """
SELECT * FROM loan_daily
WHERE NOT (snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1)
"""

LEDGER_LATEST_VERSION_SQL = f"WITH base AS (SELECT * FROM loan_daily), {_LATEST_VERSION} SELECT * FROM latest"

LATEST_LOAN_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC NULLS LAST,
    ingested_at DESC NULLS LAST, overdue_amt DESC NULLS LAST, paid_amt DESC NULLS LAST,
    due_amt DESC NULLS LAST, balance DESC NULLS LAST, Customer_ID DESC NULLS LAST,
    loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST, installment_num DESC NULLS LAST,
    loan_amt DESC NULLS LAST) AS rn
  FROM loan_daily) WHERE rn = 1
"""

LEDGER_DUPLICATE_REPORT_SQL = """
SELECT loan_id, snapshot_date, count(*) AS copies,
       count(DISTINCT (Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt,
                       paid_amt, overdue_amt, balance)) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM loan_daily GROUP BY loan_id, snapshot_date HAVING count(*) > 1
"""

LEDGER_VALIDATION_QUARANTINE_SQL = """
SELECT loan_id, snapshot_date, ingested_at, rule FROM (
  SELECT loan_id, snapshot_date, ingested_at, 'customer_missing' AS rule FROM loan_daily WHERE Customer_ID IS NULL
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'customer_untrimmed' FROM loan_daily
    WHERE regexp_matches(Customer_ID, '^\\s|\\s$')
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'not_month_start' FROM loan_daily WHERE day(snapshot_date) <> 1
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'amount_missing' FROM loan_daily
    WHERE due_amt IS NULL OR paid_amt IS NULL OR overdue_amt IS NULL
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'overpaid' FROM loan_daily WHERE overdue_amt < 0
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'overdue_without_due' FROM loan_daily
    WHERE overdue_amt > 0 AND (due_amt IS NULL OR due_amt = 0)
  UNION ALL SELECT loan_id, snapshot_date, ingested_at, 'late' FROM loan_daily
    WHERE epoch(ingested_at) > (epoch(CAST(snapshot_date AS TIMESTAMP)) + 31 * 86400)
)
"""

LEDGER_PASSING_ROWS_SQL = """
SELECT * FROM loan_daily
WHERE Customer_ID IS NOT NULL AND NOT regexp_matches(Customer_ID, '^\\s|\\s$') AND day(snapshot_date) = 1
  AND due_amt IS NOT NULL AND paid_amt IS NOT NULL AND overdue_amt IS NOT NULL AND overdue_amt >= 0
  AND NOT (overdue_amt > 0 AND due_amt = 0)
  AND epoch(ingested_at) <= epoch(CAST(snapshot_date AS TIMESTAMP)) + 31 * 86400
"""

LOAN_SNAPSHOT_GAPS_SQL = """
WITH m AS (SELECT DISTINCT loan_id, snapshot_date FROM loan_daily WHERE day(snapshot_date) = 1),
b AS (SELECT loan_id, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM m GROUP BY loan_id),
s AS (SELECT loan_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                 INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM b)
SELECT s.loan_id, s.missing_month FROM s
LEFT JOIN m ON m.loan_id = s.loan_id AND m.snapshot_date = s.missing_month
WHERE m.loan_id IS NULL
"""

LOAN_SILVER_BACKFILL_SQL = f"{SILVER_BACKFILL_CTE} SELECT * FROM silver_dpd"

LABELS_CTE = f"""{SILVER_BACKFILL_CTE}, labels AS (
  SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
         '30dpd_6mob' AS label_def, snapshot_date
  FROM silver_dpd WHERE mob = 6
)"""

LOAN_LABEL_BACKFILL_SQL = f"{LABELS_CTE} SELECT * FROM labels"

DEFAULT_RATE_BY_MONTH_SQL = f"""{LABELS_CTE}
SELECT snapshot_date, count(*) AS labelled, CAST(sum(label) AS BIGINT) AS defaults,
       sum(label) / count(*) AS default_rate
FROM labels GROUP BY snapshot_date
"""

LABEL_PREVIEW_SQL = f"""{LABELS_CTE}
SELECT * FROM labels ORDER BY snapshot_date, loan_id, Customer_ID NULLS FIRST, label LIMIT 20
"""

LAYER_ROW_COUNTS_SQL = f"""{LABELS_CTE},
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01',
                                              INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
c AS (
  SELECT 'bronze' AS layer, snapshot_date, count(*) AS n FROM src GROUP BY 2
  UNION ALL SELECT 'silver', snapshot_date, count(*) FROM silver_dpd GROUP BY 2
  UNION ALL SELECT 'gold', snapshot_date, count(*) FROM labels GROUP BY 2
),
grid AS (SELECT l.layer, m.snapshot_date FROM (VALUES ('bronze'), ('silver'), ('gold')) l(layer), months m)
SELECT grid.layer, grid.snapshot_date, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c ON c.layer = grid.layer AND c.snapshot_date = grid.snapshot_date
"""

MULTI_DEFINITION_LABELS_SQL = f"""{SILVER_BACKFILL_CTE}
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= t THEN 1 ELSE 0 END AS INTEGER) AS label,
       CAST(t AS VARCHAR) || 'dpd_' || CAST(mob AS VARCHAR) || 'mob' AS label_def, snapshot_date
FROM silver_dpd, (VALUES (30), (60), (90)) th(t)
WHERE mob IN (3, 6, 12)
"""

EVER_DPD_LABEL_SQL = f"""{DEDUPLICATED_SILVER_CTE},
hits AS (SELECT loan_id, max(CASE WHEN mob BETWEEN 1 AND 6 AND dpd >= 30 THEN 1 ELSE 0 END) AS hit
         FROM silver_dpd GROUP BY loan_id)
SELECT s.loan_id, s.Customer_ID, CAST(h.hit AS INTEGER) AS label, '30dpd_ever_6mob' AS label_def, s.snapshot_date
FROM silver_dpd s JOIN hits h USING (loan_id) WHERE s.mob = 6
"""

CUSTOMER_EXPOSURE_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT Customer_ID, snapshot_date, count(DISTINCT loan_id) AS loans,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(overdue_amt) AS DECIMAL(28,2)) AS total_overdue, max(dpd) AS max_dpd
FROM silver_dpd WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID, snapshot_date
"""

_BUCKET = """CASE WHEN {d} IS NULL THEN 'unknown' WHEN {d} <= 0 THEN 'current' WHEN {d} < 30 THEN '1-29'
  WHEN {d} < 60 THEN '30-59' WHEN {d} < 90 THEN '60-89' ELSE '90+' END"""

DPD_BUCKET_DISTRIBUTION_SQL = f"""{DEDUPLICATED_SILVER_CTE},
b AS (SELECT snapshot_date, {_BUCKET.format(d='dpd')} AS bucket, count(*) AS loans FROM silver_dpd GROUP BY 1, 2)
SELECT snapshot_date, bucket, loans, loans / sum(loans) OVER (PARTITION BY snapshot_date) AS share FROM b
"""

ROLL_RATE_MATRIX_SQL = f"""{DEDUPLICATED_SILVER_CTE},
t AS (
  SELECT cur.snapshot_date, {_BUCKET.format(d='prev.dpd')} AS from_bucket, {_BUCKET.format(d='cur.dpd')} AS to_bucket
  FROM silver_dpd cur JOIN silver_dpd prev
    ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE)
), c AS (SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans FROM t GROUP BY 1, 2, 3)
SELECT snapshot_date, from_bucket, to_bucket, loans,
       loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate FROM c
"""

DEFAULT_RATE_BY_VINTAGE_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT loan_start_date AS vintage, count(*) AS loans,
       CAST(sum(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       sum(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM silver_dpd WHERE mob = 6 GROUP BY loan_start_date
"""

VINTAGE_DPD_CURVES_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT loan_start_date AS vintage, mob, count(DISTINCT loan_id) AS loans,
       count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS delinquent,
       count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) / count(DISTINCT loan_id) AS rate
FROM silver_dpd GROUP BY loan_start_date, mob
"""

TOP_CUSTOMERS_BY_BALANCE_SQL = f"""{DEDUPLICATED_SILVER_CTE},
c AS (SELECT Customer_ID, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance, count(DISTINCT loan_id) AS loans
      FROM silver_dpd WHERE snapshot_date = DATE '2024-12-01' AND Customer_ID IS NOT NULL GROUP BY Customer_ID)
SELECT CAST(row_number() OVER (ORDER BY total_balance DESC, Customer_ID) AS INTEGER) AS rank,
       Customer_ID, total_balance, loans
FROM c ORDER BY total_balance DESC, Customer_ID LIMIT 10
"""

LOAN_PERFORMANCE_SUMMARY_SQL = f"""{DEDUPLICATED_SILVER_CTE},
agg AS (SELECT loan_id, count(*) AS months, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
               max(dpd) AS max_dpd, coalesce(bool_or(dpd >= 30), false) AS ever_30dpd
        FROM silver_dpd GROUP BY loan_id)
SELECT a.loan_id, s.Customer_ID, a.months, a.first_snapshot, a.last_snapshot, a.max_dpd, a.ever_30dpd,
       s.balance AS last_balance, s.overdue_amt AS last_overdue
FROM agg a JOIN silver_dpd s ON s.loan_id = a.loan_id AND s.snapshot_date = a.last_snapshot
"""

ON_TIME_MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month,
       count(*) FILTER (WHERE epoch(ingested_at) <= epoch(CAST(snapshot_date AS TIMESTAMP)) + 31 * 86400) AS on_time_rows,
       count(*) FILTER (WHERE epoch(ingested_at) > epoch(CAST(snapshot_date AS TIMESTAMP)) + 31 * 86400) AS late_rows
FROM loan_daily GROUP BY 1
"""

LEDGER_STREAM_SILVER_SQL = f"{DEDUPLICATED_SILVER_CTE} SELECT * FROM silver_dpd"

LEDGER_STREAM_LABELS_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM silver_dpd WHERE mob = 6
"""

APPROX_OVERDUE_EXACT_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT snapshot_date, overdue_amt FROM silver_dpd WHERE overdue_amt > 0
"""

MONTH_RERUN_OVERWRITE_SQL = f"{LABELS_CTE} SELECT * FROM labels WHERE snapshot_date <> DATE '2024-06-01'"

LABEL_BACKFILL_BY_DEFINITION_SQL = LOAN_LABEL_BACKFILL_SQL.replace("30dpd_6mob", "90dpd_12mob").replace(
    "dpd >= 30", "dpd >= 90").replace("mob = 6", "mob = 12")

PORTFOLIO_ROLL_FORWARD_SQL = f"""{DEDUPLICATED_SILVER_CTE},
months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2023-02-01', DATE '2024-12-02', INTERVAL 1 MONTH) r(m)),
now AS (SELECT m, loan_id, balance, paid_amt FROM months JOIN silver_dpd ON snapshot_date = m),
prev AS (SELECT m, loan_id, balance FROM months JOIN silver_dpd ON snapshot_date = m - INTERVAL 1 MONTH),
pairs AS (SELECT coalesce(n.m, p.m) AS m, p.balance AS b, n.balance AS a, n.paid_amt AS paid,
                 p.loan_id IS NULL AS entering, n.loan_id IS NULL AS leaving
          FROM now n FULL JOIN prev p ON n.m = p.m AND n.loan_id = p.loan_id),
sums AS (SELECT months.m AS snapshot_date, coalesce(sum(b), 0) AS opening,
       coalesce(sum(a) FILTER (entering), 0) AS entered, coalesce(sum(b) FILTER (leaving), 0) AS departed,
       coalesce(sum(b - a), 0) AS reduced, coalesce(sum(a), 0) AS closing,
       coalesce(sum(paid) FILTER (NOT entering AND NOT leaving), 0) AS paid
FROM months LEFT JOIN pairs ON months.m = pairs.m GROUP BY 1)
SELECT snapshot_date, CAST(opening AS DECIMAL(28,2)) AS opening, CAST(entered AS DECIMAL(28,2)) AS entered,
       CAST(departed AS DECIMAL(28,2)) AS departed, CAST(reduced AS DECIMAL(28,2)) AS reduced,
       CAST(closing AS DECIMAL(28,2)) AS closing, CAST(paid AS DECIMAL(28,2)) AS paid,
       CAST(reduced - paid AS DECIMAL(28,2)) AS unexplained FROM sums
"""

BORROWER_HISTORY_AT_START_SQL = f"""{DEDUPLICATED_SILVER_CTE}
SELECT l.loan_id, l.Customer_ID, l.loan_start_date, l.snapshot_date,
       CAST(CASE WHEN l.dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       count(DISTINCT h.loan_id) AS prior_loans, count(*) FILTER (h.dpd >= 30) AS prior_late_months,
       CAST(max(h.dpd) AS INTEGER) AS prior_max_dpd,
       CAST(coalesce(sum(h.balance) FILTER (
           h.snapshot_date = date_trunc('month', l.loan_start_date) - INTERVAL 1 MONTH), 0) AS DECIMAL(28,2)) AS prior_balance
FROM silver_dpd l LEFT JOIN silver_dpd h ON h.Customer_ID = l.Customer_ID AND h.snapshot_date < l.loan_start_date
WHERE l.mob = 6 GROUP BY ALL
"""

DELINQUENCY_EPISODES_SQL = f"""{DEDUPLICATED_SILVER_CTE},
late AS (SELECT * FROM silver_dpd WHERE overdue_amt > 0),
firsts AS (SELECT loan_id, snapshot_date AS first_month FROM late l WHERE NOT EXISTS (
    FROM late p WHERE p.loan_id = l.loan_id AND p.snapshot_date = l.snapshot_date - INTERVAL 1 MONTH)),
runs AS (SELECT l.*, f.first_month FROM late l ASOF JOIN firsts f
         ON l.loan_id = f.loan_id AND l.snapshot_date >= f.first_month),
episodes AS (SELECT loan_id, first_month, max(snapshot_date) AS last_month, count(*) AS months,
                    max(dpd) AS max_dpd, max(overdue_amt) AS max_overdue FROM runs GROUP BY 1, 2)
SELECT e.*, CASE WHEN last_month = DATE '2024-12-01' THEN 'open' WHEN EXISTS (
    FROM silver_dpd n WHERE n.loan_id = e.loan_id AND n.snapshot_date = e.last_month + INTERVAL 1 MONTH)
    THEN 'cured' ELSE 'ended' END AS outcome
FROM episodes e
"""

# Label of the newest version at each arrival; of equal labels in a row only the first counts.
LABEL_HISTORY_SQL = f"""WITH base AS ({LANDED_LEDGER_SQL}),
{_LATEST_VERSION.replace("loan_id, snapshot_date ORDER", "loan_id, snapshot_date, ingested_at ORDER")},
src AS (SELECT * FROM latest),
{_SILVER_FROM_SRC.replace("SELECT loan_id,", "SELECT ingested_at, loan_id,")},
known AS (SELECT loan_id, snapshot_date, ingested_at AS t, CASE WHEN mob = 6 THEN CAST(coalesce(dpd >= 30, false) AS INTEGER) END AS label
          FROM silver_dpd),
firsts AS (FROM known k WHERE label IS DISTINCT FROM (
    SELECT arg_max(coalesce(p.label, -1), p.t) FROM known p
    WHERE p.loan_id = k.loan_id AND p.snapshot_date = k.snapshot_date AND p.t < k.t))
SELECT loan_id, snapshot_date, label, t AS known_from,
       (SELECT min(n.t) FROM known n WHERE n.loan_id = f.loan_id AND n.snapshot_date = f.snapshot_date AND n.t > f.t
        AND n.label IS DISTINCT FROM f.label) AS known_until
FROM firsts f WHERE label IS NOT NULL
"""

_FORECAST_BUCKETS = "['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'closed']"

DELINQUENCY_FORECAST_SQL = f"""{DEDUPLICATED_SILVER_CTE.replace("WITH base", "WITH RECURSIVE base", 1)},
b AS (SELECT loan_id, snapshot_date AS m, {_BUCKET.format(d="dpd")} AS bucket FROM silver_dpd),
buckets AS (SELECT unnest({_FORECAST_BUCKETS}) AS bucket),
steps AS (SELECT x.bucket AS a, coalesce(y.bucket, 'closed') AS b, count(*) AS n
          FROM b x LEFT JOIN b y ON y.loan_id = x.loan_id AND y.m = x.m + INTERVAL 1 MONTH
          WHERE x.m < DATE '2024-12-01' GROUP BY 1, 2),
p AS (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS p FROM steps
      UNION ALL SELECT bucket, bucket, 1 FROM buckets WHERE bucket NOT IN (SELECT a FROM steps)),
book AS (SELECT DATE '2024-12-01' AS m, bucket, CAST((SELECT count(*) FROM b WHERE m = DATE '2024-12-01' AND b.bucket = buckets.bucket)
                AS DOUBLE) AS loans FROM buckets
         UNION ALL
         SELECT CAST(m + INTERVAL 1 MONTH AS DATE), buckets.bucket, sum(CASE WHEN p.b = buckets.bucket THEN loans * p ELSE 0 END)
         FROM book JOIN p ON p.a = book.bucket, buckets WHERE m < DATE '2025-12-01' GROUP BY 1, 2)
SELECT m AS snapshot_date, bucket, loans, loans / nullif(sum(loans) OVER (PARTITION BY m), 0) AS share
FROM book WHERE m > DATE '2024-12-01'
"""

LEDGER_CUSTOMER_REPAIR_SQL = r"""
WITH texts AS (SELECT Customer_ID AS t, 0 AS listed FROM loan_daily UNION ALL SELECT Customer_ID, 1 FROM cust_attributes
               UNION ALL SELECT Customer_ID, 1 FROM cust_financials UNION ALL SELECT Customer_ID, 1 FROM clickstream_features),
keys AS (SELECT t, nullif(translate(trim(t, e' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS k,
                sum(listed) AS listed, count(*) AS n FROM texts GROUP BY ALL),
spelt AS (SELECT k, first(t ORDER BY listed DESC, CASE WHEN listed > 0 THEN 0 ELSE n END DESC, t) AS spelling
          FROM keys WHERE k IS NOT NULL GROUP BY k),
keyed AS (SELECT l.*, keys.k FROM loan_daily l LEFT JOIN keys ON keys.t = l.Customer_ID),
owners AS (SELECT loan_id, min(k) AS owner FROM keyed GROUP BY 1 HAVING count(DISTINCT k) = 1)
SELECT keyed.loan_id, spelling, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance,
       snapshot_date, ingested_at, CASE WHEN keyed.k IS NULL AND spelling IS NULL THEN 'unresolved' WHEN keyed.k IS NULL THEN 'filled'
                                        WHEN spelling <> Customer_ID THEN 'respelt' ELSE 'none' END AS repair
FROM keyed LEFT JOIN owners ON owners.loan_id = keyed.loan_id LEFT JOIN spelt ON spelt.k = coalesce(keyed.k, owner)
"""
