"""Reference SQL (DuckDB dialect) for the line and daily-series jobs.

Each constant states in plain SQL what a job returns, over views named after
the tables (``invoice_lines``, ``store_orders``, ``products``). The tests run
them in DuckDB against the same Parquet files and compare with the Spark
results. They are specifications, written independently of the DataFrame
code: the Spark jobs never execute them.
"""

# Cleaning: the first of the four sale-time formats that matches the whole
# text, measures coerced, lines kept with a time, quantity != 0, price >= 0.
_COERCED = r"""
coerced AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(InvoiceDate, '\d{2}/\d{2}/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_full_match(InvoiceDate, '\d{2}/\d{2}/\d{4} ([01]\d|2[0-3]):[0-5]\d')
           THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           THEN try_strptime(InvoiceDate, '%Y-%m-%dT%H:%M:%S') END
    ) AS __ts,
    COALESCE(TRY_CAST(trunc(TRY_CAST(trim(Quantity) AS DOUBLE)) AS BIGINT), 0) AS __q,
    COALESCE(CASE WHEN isnan(TRY_CAST(trim(UnitPrice) AS DOUBLE)) THEN NULL
                  ELSE TRY_CAST(trim(UnitPrice) AS DOUBLE) END, 0.0) AS __p
  FROM invoice_lines
)"""

_CLEAN = (
    "WITH "
    + _COERCED.strip()
    + r""",
clean AS (
  SELECT InvoiceNo, StockCode, Description, __q AS Quantity, InvoiceDate, __p AS UnitPrice,
         CustomerID, Country, source_file, loaded_at, __ts AS InvoiceDateParsed,
         __q * __p AS TotalPrice,
         CAST(__ts AS DATE) AS d,
         CAST(__q AS DECIMAL(20,0)) * TRY_CAST(__p AS DECIMAL(18,4)) AS v
  FROM coerced
  WHERE __ts IS NOT NULL AND __q <> 0 AND __p >= 0
)"""
)

_DAILY = (
    _CLEAN
    + r""",
daily AS (
  SELECT d AS date,
         CAST(round(sum(v), 2) AS DOUBLE) AS daily_revenue,
         CAST(sum(Quantity) AS BIGINT) AS daily_quantity,
         CAST(count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS num_transactions
  FROM clean GROUP BY d
),
bounds AS (SELECT min(date) AS min_date, max(date) AS max_date FROM daily),
spine AS (
  SELECT CAST(s.generate_series AS DATE) AS date
  FROM bounds, generate_series(bounds.min_date, bounds.max_date, INTERVAL 1 DAY) AS s
),
filled AS (
  SELECT spine.date,
         COALESCE(daily.daily_revenue, 0.0) AS daily_revenue,
         COALESCE(daily.daily_quantity, 0) AS daily_quantity,
         COALESCE(daily.num_transactions, 0) AS num_transactions
  FROM spine LEFT JOIN daily USING (date)
)"""
)

CLEAN_SALES_SQL = (
    _CLEAN
    + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, loaded_at, InvoiceDateParsed, TotalPrice
FROM clean"""
)

QUARANTINE_LINES_SQL = (
    "WITH "
    + _COERCED.strip()
    + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, loaded_at,
       CASE WHEN __ts IS NULL THEN 'bad_date' WHEN __q = 0 THEN 'zero_quantity' ELSE 'negative_price' END
         AS reason
FROM coerced
WHERE __ts IS NULL OR __q = 0 OR __p < 0"""
)

CLEAN_SUMMARY_SQL = (
    "WITH "
    + _COERCED.strip()
    + """,
tagged AS (
  SELECT *, CASE WHEN __ts IS NULL THEN 'bad_date' WHEN __q = 0 THEN 'zero_quantity'
                 WHEN __p < 0 THEN 'negative_price' END AS reason
  FROM coerced
)
SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE reason = 'bad_date') AS BIGINT) AS bad_date_rows,
       CAST(count(*) FILTER (WHERE reason = 'zero_quantity') AS BIGINT) AS zero_quantity_rows,
       CAST(count(*) FILTER (WHERE reason = 'negative_price') AS BIGINT) AS negative_price_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL AND InvoiceNo IS NULL) AS BIGINT) AS null_invoice_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL AND __p = 0) AS BIGINT) AS zero_price_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS repeated_rows
FROM tagged"""
)

DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2"""

PARSE_TIMESTAMPS_SQL = (
    "WITH "
    + _COERCED.strip()
    + """
SELECT DISTINCT InvoiceDate AS raw, __ts AS parsed FROM coerced"""
)

COERCE_MEASURES_SQL = """
SELECT DISTINCT 'quantity' AS role, Quantity AS raw,
       CAST(COALESCE(TRY_CAST(trunc(TRY_CAST(trim(Quantity) AS DOUBLE)) AS BIGINT), 0) AS DOUBLE) AS value
FROM invoice_lines
UNION ALL
SELECT DISTINCT 'price' AS role, UnitPrice AS raw,
       COALESCE(CASE WHEN isnan(TRY_CAST(trim(UnitPrice) AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(trim(UnitPrice) AS DOUBLE) END, 0.0) AS value
FROM invoice_lines"""

UNIFIED_LINES_SQL = (
    _CLEAN
    + """
SELECT 'invoice_lines' AS source, InvoiceNo AS invoice, StockCode AS stock_code,
       CAST(NULL AS BIGINT) AS store_id, InvoiceDateParsed AS ts, Quantity AS quantity,
       UnitPrice AS unit_price, TotalPrice AS total_price
FROM clean
UNION ALL
SELECT 'store_orders', CAST(ReceiptId AS VARCHAR), Sku, StoreId, OrderDate,
       CAST(COALESCE(Qty, 0) AS BIGINT),
       COALESCE(CASE WHEN isnan(Price) THEN NULL ELSE Price END, 0.0),
       CAST(COALESCE(Qty, 0) AS BIGINT) * COALESCE(CASE WHEN isnan(Price) THEN NULL ELSE Price END, 0.0)
FROM store_orders
WHERE OrderDate IS NOT NULL AND COALESCE(Qty, 0) <> 0
  AND COALESCE(CASE WHEN isnan(Price) THEN NULL ELSE Price END, 0.0) >= 0"""
)

DAILY_REVENUE_SQL = _DAILY + "\nSELECT date, daily_revenue FROM daily"
DAILY_QUANTITY_SQL = _DAILY + "\nSELECT date, daily_quantity FROM daily"
DAILY_TRANSACTIONS_SQL = _DAILY + "\nSELECT date, num_transactions FROM daily"
SERIES_BOUNDS_SQL = _DAILY + "\nSELECT min_date, max_date FROM bounds WHERE min_date IS NOT NULL"
DATE_SPINE_SQL = _DAILY + "\nSELECT date FROM spine"
GAP_FILL_SQL = _DAILY + "\nSELECT date, daily_revenue, daily_quantity, num_transactions FROM filled"
MISSING_DAYS_SQL = (
    _DAILY
    + "\nSELECT date, CAST(isodow(date) AS INTEGER) AS day_of_week FROM filled"
    + " WHERE date NOT IN (SELECT date FROM daily)"
)
FUTURE_SPINE_SQL = (
    _DAILY
    + """
SELECT CAST(max_date + INTERVAL (i) DAY AS DATE) AS date
FROM bounds, range(1, 31) AS r(i)"""
)
FUTURE_FEATURES_SQL = (
    _DAILY
    + """
SELECT CAST(max_date + INTERVAL (i) DAY AS DATE) AS date,
       CAST(date_diff('day', min_date, CAST(max_date + INTERVAL (i) DAY AS DATE)) AS DOUBLE) AS day_index,
       CAST(month(max_date + INTERVAL (i) DAY) AS INTEGER) AS month,
       CAST(isodow(max_date + INTERVAL (i) DAY) AS INTEGER) AS day_of_week,
       0.0 AS prev_revenue, 0.0 AS lag_1, 0.0 AS lag_2, 0.0 AS lag_3, 0.0 AS lag_7,
       0.0 AS rolling_avg_3, 0.0 AS rolling_avg_7
FROM bounds, range(1, 31) AS r(i)"""
)

_FEATURES = r"""
SELECT date, daily_revenue, daily_quantity, num_transactions,
       CAST(date_diff('day', (SELECT min_date FROM bounds), date) AS DOUBLE) AS day_index,
       CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) AS INTEGER) AS day_of_week,
       COALESCE(lag(daily_revenue, 1) OVER w, 0.0) AS lag_1,
       COALESCE(lag(daily_revenue, 2) OVER w, 0.0) AS lag_2,
       COALESCE(lag(daily_revenue, 3) OVER w, 0.0) AS lag_3,
       COALESCE(lag(daily_revenue, 7) OVER w, 0.0) AS lag_7,
       COALESCE(avg(daily_revenue) OVER (w ROWS BETWEEN {r3}), 0.0) AS rolling_avg_3,
       COALESCE(avg(daily_revenue) OVER (w ROWS BETWEEN {r7}), 0.0) AS rolling_avg_7
FROM filled
WINDOW w AS (ORDER BY date)"""

DAILY_SALES_SQL = _DAILY + _FEATURES.format(r3="2 PRECEDING AND CURRENT ROW", r7="6 PRECEDING AND CURRENT ROW")
DAILY_SALES_PRIOR_FRAMES_SQL = _DAILY + _FEATURES.format(
    r3="3 PRECEDING AND 1 PRECEDING", r7="7 PRECEDING AND 1 PRECEDING"
)
DAILY_PREVIEW_SQL = (
    _DAILY
    + ",\nfeatures AS ("
    + _FEATURES.format(r3="2 PRECEDING AND CURRENT ROW", r7="6 PRECEDING AND CURRENT ROW")
    + "\n)\nSELECT * FROM features ORDER BY date LIMIT 20"
)

GROWTH_LABEL_SQL = (
    _DAILY
    + """
SELECT date, daily_revenue,
       COALESCE(lag(daily_revenue) OVER (ORDER BY date), 0.0) AS prev_revenue,
       CASE WHEN daily_revenue > lag(daily_revenue) OVER (ORDER BY date) THEN 1.0 ELSE 0.0 END AS growth
FROM filled"""
)

TIME_SPLIT_SQL = (
    _DAILY
    + """
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS row_number,
       CASE WHEN row_number() OVER (ORDER BY date) <= (count(*) OVER () * 4) // 5 THEN 'train' ELSE 'test' END
         AS split
FROM filled"""
)

WEEKDAY_PROFILE_SQL = (
    _DAILY
    + """
SELECT CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS days,
       avg(daily_revenue) AS avg_revenue, CAST(avg(num_transactions) AS DOUBLE) AS avg_transactions
FROM filled GROUP BY 1"""
)

LATE_LINES_BY_DAY_SQL = (
    _CLEAN
    + """
SELECT d AS date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(d + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', d, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM clean GROUP BY d"""
)

INVOICE_TOTALS_SQL = (
    _CLEAN
    + """
SELECT InvoiceNo, min(d) AS invoice_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(round(sum(v), 2) AS DOUBLE) AS total,
       starts_with(InvoiceNo, 'C') AS cancellation
FROM clean WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo"""
)

MONTHLY_REVENUE_SQL = (
    _CLEAN
    + """
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(round(sum(v), 2) AS DOUBLE) AS revenue,
       CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS transactions,
       CAST(count(DISTINCT d) AS BIGINT) AS active_days
FROM clean GROUP BY 1"""
)

REVENUE_ROLLUP_SQL = (
    _CLEAN
    + """
SELECT CASE grouping(Country, m) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
            WHEN 2 THEN 'month' ELSE 'all' END AS level,
       Country, m AS month, CAST(round(sum(v), 2) AS DOUBLE) AS revenue,
       CAST(sum(Quantity) AS BIGINT) AS quantity
FROM (SELECT *, CAST(date_trunc('month', d) AS DATE) AS m FROM clean)
GROUP BY CUBE (Country, m)"""
)

TOP_PRODUCTS_SQL = (
    _CLEAN
    + """,
per_code AS (
  SELECT upper(trim(StockCode)) AS stock_code, CAST(round(sum(v), 2) AS DOUBLE) AS revenue,
         CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS lines
  FROM clean GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank,
       stock_code, revenue, quantity, lines
FROM per_code ORDER BY revenue DESC, stock_code LIMIT 10"""
)

RETURNS_DAILY_SQL = (
    _CLEAN
    + """
SELECT d AS date, CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS return_lines,
       CAST(COALESCE(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_units,
       COALESCE(-CAST(round(sum(v) FILTER (WHERE Quantity < 0), 2) AS DOUBLE), 0.0) AS return_value
FROM clean GROUP BY d"""
)

GROWTH_PROBABILITY_SQL = """
SELECT RunId, TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, prediction,
       TRY_CAST(trim(CASE WHEN contains(probability, '[') AND contains(probability, ',')
                          THEN string_split(trim(probability, '[]'), ',')[-1]
                          ELSE probability END) AS DOUBLE) AS prob_growth
FROM scored_days
ORDER BY RunId, date"""

SCAN_INVOICE_LINES_SQL = "SELECT * FROM invoice_lines"

PUBLISH_CLEAN_LINES_SQL = (
    _CLEAN
    + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, loaded_at, InvoiceDateParsed, TotalPrice, d AS sale_date
FROM clean"""
)

CATEGORY_MONTHLY_REVENUE_SQL = (
    _CLEAN
    + """
SELECT p.Category, CAST(date_trunc('month', c.d) AS DATE) AS month,
       CAST(round(sum(c.v), 2) AS DOUBLE) AS revenue, CAST(sum(c.Quantity) AS BIGINT) AS quantity,
       CAST(count(*) AS BIGINT) AS lines
FROM clean c LEFT JOIN products p ON upper(trim(c.StockCode)) = p.StockCode
GROUP BY 1, 2"""
)

LINE_TOTAL_SQL = _CLEAN + "\nSELECT InvoiceNo, Quantity, UnitPrice, TotalPrice FROM clean"

DROP_UNDATED_SQL = (
    "WITH "
    + _COERCED.strip()
    + """
SELECT InvoiceNo, InvoiceDate, __ts AS InvoiceDateParsed, __q AS Quantity, __p AS UnitPrice
FROM coerced WHERE __ts IS NOT NULL"""
)

FILTER_VALID_LINES_SQL = DROP_UNDATED_SQL + " AND __q <> 0 AND __p >= 0"

SERIES_LENGTH_SQL = (
    _DAILY
    + """
SELECT CAST(count(*) AS BIGINT) AS n_days, CAST((count(*) * 4) // 5 AS BIGINT) AS train_days FROM filled"""
)

_FEATURE_TABLE = (
    _DAILY
    + ",\nfeatures AS ("
    + _FEATURES.format(r3="2 PRECEDING AND CURRENT ROW", r7="6 PRECEDING AND CURRENT ROW")
    + "\n)"
)

LAG_FEATURES_SQL = _FEATURE_TABLE + "\nSELECT date, daily_revenue, lag_1, lag_2, lag_3, lag_7 FROM features"
ROLLING_MEANS_SQL = _FEATURE_TABLE + "\nSELECT date, daily_revenue, rolling_avg_3, rolling_avg_7 FROM features"
SORT_BY_DATE_SQL = _FEATURE_TABLE + "\nSELECT * FROM features ORDER BY date"
DAY_INDEX_SQL = _FEATURE_TABLE + "\nSELECT date, day_index FROM features"
CALENDAR_MONTH_SQL = _FEATURE_TABLE + "\nSELECT date, month FROM features"
ISO_WEEKDAY_SQL = _FEATURE_TABLE + "\nSELECT date, day_of_week FROM features"

# Files whose newest version replaces what was delivered under their name.
RESTATED_DAILY_SALES_SQL = (
    """
WITH newest AS (SELECT ReplacesFile, max(Revision) AS Revision FROM restated_lines GROUP BY ReplacesFile),
restated_feed AS (
  SELECT * FROM invoice_lines WHERE source_file NOT IN (SELECT ReplacesFile FROM newest)
  UNION ALL BY NAME
  SELECT * EXCLUDE (ReplacesFile, Revision) FROM restated_lines SEMI JOIN newest USING (ReplacesFile, Revision)
),"""
    + DAILY_SALES_SQL.removeprefix("WITH").replace("FROM invoice_lines", "FROM restated_feed")
)

_CODE = r"upper(trim(StockCode, e' \t\n\x0b\f\r '))"

MATCH_RETURNS_SQL = (
    _CLEAN
    + f""",
coded AS (SELECT *, {_CODE} AS code, row_number() OVER () AS line FROM clean),
matched AS (
  SELECT r.line, s.InvoiceNo AS sale_invoice, s.InvoiceDateParsed AS sold_at,
         row_number() OVER (PARTITION BY r.line ORDER BY s.InvoiceDateParsed DESC, s.InvoiceNo NULLS LAST) AS choice
  FROM coded r JOIN coded s ON s.CustomerID = r.CustomerID AND s.code = r.code
       AND s.InvoiceDateParsed < r.InvoiceDateParsed AND r.Quantity < 0 AND s.Quantity > 0
)
SELECT InvoiceNo, CustomerID, code AS stock_code, InvoiceDateParsed AS returned_at, Quantity AS quantity,
       sale_invoice, sold_at
FROM coded LEFT JOIN (SELECT * FROM matched WHERE choice = 1) USING (line)
WHERE Quantity < 0"""
)

BASKET_PAIRS_SQL = (
    _CLEAN
    + f""",
held AS (SELECT DISTINCT InvoiceNo, {_CODE} AS code FROM clean WHERE Quantity > 0 AND InvoiceNo IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM held),
single AS (SELECT code, count(*) AS n FROM held GROUP BY code),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS baskets
  FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_ab,
       baskets / b.n AS confidence_ba, CAST(baskets AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b, total
WHERE 100 * baskets >= total.n"""
)

COHORT_RETENTION_SQL = (
    _CLEAN
    + """,
bought AS (SELECT CustomerID, date_trunc('month', d) AS month, v FROM clean WHERE Quantity > 0 AND CustomerID IS NOT NULL),
cohorts AS (SELECT CustomerID, min(month) AS cohort FROM bought GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number, cohort_size,
       count(DISTINCT CustomerID) AS customers, count(DISTINCT CustomerID) / cohort_size AS retention,
       CAST(round(sum(v), 2) AS DOUBLE) AS revenue
FROM bought JOIN cohorts USING (CustomerID) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size"""
)

HOURLY_PROFILE_SQL = (
    _CLEAN
    + """,
span AS (SELECT min(d) AS first_day, max(d) AS last_day FROM clean),
days AS (
  SELECT isodow(day) AS day_of_week, count(*) AS days
  FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM span) GROUP BY 1)
SELECT CAST(isodow(c.d) AS INT) AS day_of_week, CAST(hour(c.InvoiceDateParsed) AS INT) AS hour, any_value(days) AS days,
       CAST(sum(c.v) AS DOUBLE) / any_value(days) AS avg_revenue, count(*) / any_value(days) AS avg_lines
FROM clean c JOIN days ON days.day_of_week = isodow(c.d)
GROUP BY 1, 2"""
)
