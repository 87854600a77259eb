"""Independent statements of what the reports return, as DuckDB SQL.

Tests run each statement over the same Parquet tables (registered as views
named after the tables) and compare its rows with the Spark job's. They are
written from the definitions of the reports with plain window functions and
joins, not from the Spark plans, so one mistake is unlikely to sit in both.
Statements exist only where SQL can state the result exactly; approximate
reports, the model and the CSV parser are tested otherwise.
"""

from __future__ import annotations

from orderstar.schema import STAGING_COLUMNS, STAGING_NAMES


def _date(c: str) -> str:
    """Calendar date of order-date text, NULL unless it has the exact M/d/yyyy H:mm form."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y %H:%M') AS DATE) END"
    )


def _isnan(c: str) -> str:
    """NaN test through the text form; DuckDB's isnan can be folded away by column statistics."""
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan')"


def _money(c: str) -> str:
    """Exact decimal sum of an amount, NaN and NULL skipped, as a double."""
    return f"CAST(SUM(TRY_CAST(CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END::VARCHAR AS DECIMAL(38,18))) AS DOUBLE)"


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


def _first(src: str, keys: str, cols: str, order: str) -> str:
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
        f"FROM {src}) WHERE _rn = 1"
    )


def star(src: str = "supply_extract") -> str:
    """CTEs of the star built from the staging relation ``src``."""
    return f"""
stg AS (SELECT * FROM {src}),
cust_src AS (SELECT customer_id, customer_fname AS first_name, customer_lname AS last_name,
             customer_segment AS segment, customer_city AS city, customer_state AS state,
             customer_country AS country, customer_zipcode AS zipcode FROM stg),
dim_customer AS ({_first('cust_src', 'customer_id',
    'customer_id, first_name, last_name, segment, city, state, country, zipcode',
    'first_name NULLS LAST, last_name NULLS LAST, segment NULLS LAST, city NULLS LAST, state NULLS LAST, '
    'country NULLS LAST, zipcode NULLS LAST')}),
dim_category AS ({_first('stg', 'category_id', 'category_id, category_name, department_id, department_name',
    'category_name NULLS LAST, department_id NULLS LAST, department_name NULLS LAST')}),
prod_src AS (SELECT product_card_id AS product_id, product_name, product_category_id AS category_id,
             product_price, product_status FROM stg),
dim_product AS ({_first('prod_src', 'product_id', 'product_id, product_name, category_id, product_price, product_status',
    'product_name NULLS LAST, category_id NULLS LAST, product_price NULLS LAST, product_status NULLS LAST')}),
ship_src AS (SELECT shipping_mode, delivery_status, days_for_shipment_scheduled AS scheduled_days,
             days_for_shipping_real AS actual_days FROM stg),
ship_pairs AS ({_first('ship_src', 'shipping_mode, delivery_status',
    'shipping_mode, delivery_status, scheduled_days, actual_days',
    'scheduled_days NULLS LAST, actual_days NULLS LAST')}),
dim_shipping AS (SELECT CAST(row_number() OVER (ORDER BY shipping_mode NULLS LAST, delivery_status NULLS LAST) AS BIGINT)
                 AS shipping_id, shipping_mode, delivery_status, scheduled_days, actual_days FROM ship_pairs),
region_pairs AS (SELECT DISTINCT market, order_region AS region FROM stg),
dim_region AS (SELECT CAST(row_number() OVER (ORDER BY market NULLS LAST, region NULLS LAST) AS BIGINT) AS region_id,
               market, region FROM region_pairs),
dates AS (SELECT DISTINCT {_date('order_date')} AS full_date FROM stg),
dim_date AS (SELECT full_date, CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
             CAST(month(full_date) AS INT) AS month, CAST(day(full_date) AS INT) AS day
             FROM dates WHERE full_date IS NOT NULL),
fact_orders AS (
  SELECT s.order_id, s.customer_id, p.product_id, s.category_id, sh.shipping_id, r.region_id,
         {_date('s.order_date')} AS order_date, s.order_item_quantity AS quantity, s.sales,
         s.order_item_discount AS discount, s.order_profit_per_order AS profit,
         s.order_item_profit_ratio AS profit_ratio, s.delivery_status, s.late_delivery_risk
  FROM stg s
  LEFT JOIN (SELECT product_id FROM dim_product) p ON s.product_card_id = p.product_id
  LEFT JOIN dim_shipping sh ON s.shipping_mode = sh.shipping_mode AND s.delivery_status = sh.delivery_status
  LEFT JOIN dim_region r ON s.market = r.market AND s.order_region = r.region)"""


def _with(body: str, src: str = "supply_extract", extra: str = "") -> str:
    prefix = f"{extra},\n" if extra else ""
    return f"WITH {prefix}{star(src)},\nresult AS ({body})\nSELECT * FROM result"


SALES_SUMMARY = f"""
SELECT {_month('order_date')} AS month, {_money('sales')} AS total_sales, {_money('profit')} AS total_profit,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(DISTINCT order_id) AS total_orders
FROM fact_orders GROUP BY 1 ORDER BY month ASC NULLS LAST"""

CUSTOMER_ANALYSIS = f"""
SELECT c.segment, COUNT(DISTINCT f.customer_id) AS customers, {_money('f.sales')} AS revenue,
       {_money('f.profit')} AS profit
FROM fact_orders f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.segment ORDER BY revenue DESC NULLS FIRST, segment ASC NULLS LAST"""

REGION_PERFORMANCE = f"""
SELECT r.market, r.region, {_money('f.sales')} AS revenue, {_money('f.profit')} AS profit,
       COUNT(DISTINCT f.order_id) AS orders
FROM fact_orders f JOIN dim_region r ON f.region_id = r.region_id
GROUP BY r.market, r.region ORDER BY revenue DESC NULLS FIRST, market ASC NULLS LAST, region ASC NULLS LAST"""

SHIPPING_PERFORMANCE = f"""
SELECT s.shipping_mode, COUNT(DISTINCT f.order_id) AS orders, COUNT(*) AS order_lines,
       CAST(SUM(f.late_delivery_risk) AS BIGINT) AS late_lines,
       CAST(SUM(f.late_delivery_risk) AS DOUBLE) / COUNT(*) AS late_rate, {_money('f.sales')} AS revenue
FROM fact_orders f JOIN dim_shipping s ON f.shipping_id = s.shipping_id
GROUP BY s.shipping_mode ORDER BY revenue DESC NULLS FIRST, shipping_mode ASC NULLS LAST"""

KPI_TOTALS = f"""
SELECT CAST(COALESCE(SUM(CAST(total_sales::VARCHAR AS DECIMAL(38,18))), 0) AS DOUBLE) AS total_sales,
       CAST(COALESCE(SUM(CAST(total_profit::VARCHAR AS DECIMAL(38,18))), 0) AS DOUBLE) AS total_profit,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders
FROM ({SALES_SUMMARY})"""

MONTHLY_REVENUE_TREND = f"SELECT month, total_sales FROM ({SALES_SUMMARY}) ORDER BY month ASC NULLS LAST"

SEGMENT_REVENUE = f"""
SELECT segment, revenue FROM ({CUSTOMER_ANALYSIS}) ORDER BY revenue DESC NULLS FIRST, segment ASC NULLS LAST"""

TOP_REGIONS = f"""
SELECT region, revenue FROM ({REGION_PERFORMANCE})
ORDER BY revenue DESC NULLS FIRST, market ASC NULLS LAST, region ASC NULLS LAST LIMIT 10"""

KPI_LABELS = f"""
SELECT '$' || format('{{:,.2f}}', total_sales) AS sales_label, '$' || format('{{:,.2f}}', total_profit) AS profit_label,
       format('{{:,}}', total_orders) AS orders_label
FROM ({KPI_TOTALS})"""

MONTHLY_REGION_REVENUE = f"""
SELECT {_month('f.order_date')} AS month, r.market, r.region, {_money('f.sales')} AS revenue,
       {_money('f.profit')} AS profit, COUNT(DISTINCT f.order_id) AS orders
FROM fact_orders f JOIN dim_region r ON f.region_id = r.region_id GROUP BY 1, 2, 3"""

MONTHLY_SHIPPING_LATE_RATE = f"""
SELECT {_month('f.order_date')} AS month, s.shipping_mode, COUNT(*) AS order_lines,
       CAST(SUM(f.late_delivery_risk) AS BIGINT) AS late_lines,
       CAST(SUM(f.late_delivery_risk) AS DOUBLE) / COUNT(*) AS late_rate
FROM fact_orders f JOIN dim_shipping s ON f.shipping_id = s.shipping_id GROUP BY 1, 2"""

QUARTERLY_SALES = f"""
SELECT d.year, d.quarter, {_money('f.sales')} AS total_sales, {_money('f.profit')} AS total_profit,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, COUNT(DISTINCT f.order_id) AS orders
FROM fact_orders f JOIN dim_date d ON f.order_date = d.full_date
GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter"""

CATEGORY_PERFORMANCE = f"""
SELECT c.category_id, c.category_name, c.department_name, {_money('f.sales')} AS revenue,
       {_money('f.profit')} AS profit, CAST(SUM(f.quantity) AS BIGINT) AS quantity, COUNT(*) AS order_lines
FROM fact_orders f JOIN dim_category c ON f.category_id = c.category_id
GROUP BY c.category_id, c.category_name, c.department_name"""

DEPARTMENT_PERFORMANCE = f"""
SELECT c.department_id, c.department_name, {_money('f.sales')} AS revenue, {_money('f.profit')} AS profit,
       COUNT(DISTINCT f.order_id) AS orders, COUNT(*) AS order_lines
FROM fact_orders f JOIN dim_category c ON f.category_id = c.category_id
GROUP BY c.department_id, c.department_name"""

PRODUCT_PERFORMANCE = f"""
SELECT p.product_id, p.product_name, p.category_id, {_money('f.sales')} AS revenue, {_money('f.profit')} AS profit,
       CAST(SUM(f.quantity) AS BIGINT) AS quantity, COUNT(DISTINCT f.order_id) AS orders
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category_id"""

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC) AS INT) AS rank,
       product_id, product_name, revenue
FROM ({PRODUCT_PERFORMANCE}) ORDER BY rank LIMIT 10"""

TOP_CUSTOMERS_BY_REVENUE = f"""
SELECT t.rank, t.customer_id, c.first_name, c.last_name, t.revenue, t.orders FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS INT) AS rank, * FROM (
    SELECT customer_id, {_money('sales')} AS revenue, COUNT(DISTINCT order_id) AS orders
    FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)) t
LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
WHERE t.rank <= 10 ORDER BY t.rank"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_id, rank, product_id, revenue FROM (
  SELECT p.category_id, p.product_id, {_money('f.sales')} AS revenue,
         CAST(row_number() OVER (PARTITION BY p.category_id ORDER BY {_money('f.sales')} DESC NULLS LAST,
                                 p.product_id ASC) AS INT) AS rank
  FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.category_id, p.product_id)
WHERE rank <= 3"""

MARKET_SEGMENT_REVENUE = f"""
SELECT r.market, c.segment, {_money('f.sales')} AS revenue, {_money('f.profit')} AS profit,
       COUNT(DISTINCT f.customer_id) AS customers
FROM fact_orders f JOIN dim_region r ON f.region_id = r.region_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY r.market, c.segment"""

DELIVERY_STATUS_BREAKDOWN = """
SELECT shipping_mode, delivery_status, order_lines,
       CAST(order_lines AS DOUBLE) / SUM(order_lines) OVER (PARTITION BY shipping_mode) AS share
FROM (SELECT s.shipping_mode, s.delivery_status, COUNT(*) AS order_lines
      FROM fact_orders f JOIN dim_shipping s ON f.shipping_id = s.shipping_id
      GROUP BY s.shipping_mode, s.delivery_status)"""

SHIPPING_DELAY_BY_MODE = """
SELECT shipping_mode, COUNT(*) AS lines, AVG(CAST(days_for_shipment_scheduled AS DOUBLE)) AS avg_scheduled_days,
       AVG(CAST(days_for_shipping_real AS DOUBLE)) AS avg_actual_days,
       AVG(CAST(days_for_shipping_real - days_for_shipment_scheduled AS DOUBLE)) AS avg_delay_days,
       AVG(CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1.0 ELSE 0.0 END) AS late_share
FROM stg WHERE shipping_mode IS NOT NULL AND days_for_shipping_real IS NOT NULL
  AND days_for_shipment_scheduled IS NOT NULL
GROUP BY shipping_mode"""

LATE_DELIVERY_BY_REGION = """
SELECT r.market, r.region, COUNT(*) AS order_lines, CAST(SUM(f.late_delivery_risk) AS BIGINT) AS late_lines,
       CAST(SUM(f.late_delivery_risk) AS DOUBLE) / COUNT(*) AS late_rate
FROM fact_orders f JOIN dim_region r ON f.region_id = r.region_id GROUP BY r.market, r.region"""

ORDER_TOTALS = f"""
SELECT order_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity, {_money('sales')} AS sales,
       {_money('profit')} AS profit, MIN(order_date) AS order_date
FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id"""

CUSTOMER_ORDER_HISTORY = f"""
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, {_money('sales')} AS revenue,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STAR_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {src}"
    for t, src in [("stg_supply_chain", "stg"), ("dim_customer", "dim_customer"), ("dim_product", "dim_product"),
                   ("dim_category", "dim_category"), ("dim_shipping", "dim_shipping"), ("dim_region", "dim_region"),
                   ("dim_date", "dim_date"), ("fact_orders", "fact_orders")]
)

_NULL_CHECKS = [("fact_orders", c) for c in
                ["order_id", "customer_id", "product_id", "category_id", "shipping_id", "region_id", "order_date"]] + [
    ("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_category", "category_id"),
    ("dim_shipping", "shipping_id"), ("dim_region", "region_id")]

CHECK_NULLS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_count FROM {t}" for t, c in _NULL_CHECKS
)

CHECK_DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) "
    f"AS duplicate_keys FROM (SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY {k})"
    for t, k in [("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_category", "category_id"),
                 ("dim_shipping", "shipping_id"), ("dim_region", "region_id")]
)

CHECK_BUSINESS_RULES = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, CAST(COUNT(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM fact_orders"
    for name, pred in [
        ("negative_sales", "sales < 0"),
        ("negative_quantity", "quantity < 0"),
        ("profit_ratio_out_of_range", f"profit_ratio < -5 OR profit_ratio > 5 OR {_isnan('profit_ratio')}"),
        ("invalid_order_date", "order_date IS NULL"),
    ]
)

QUALITY_REPORT = f"""
SELECT 'row_counts' AS check_group, table_name, 'rows' AS subject, row_count AS observed, TRUE AS passed
FROM ({STAR_TABLE_COUNTS})
UNION ALL SELECT 'nulls', table_name, column_name, null_count, null_count = 0 FROM ({CHECK_NULLS})
UNION ALL SELECT 'duplicates', table_name, key_column, duplicate_keys, duplicate_keys = 0 FROM ({CHECK_DUPLICATE_KEYS})
UNION ALL SELECT 'business_rules', 'fact_orders', rule_name, violations, violations = 0 FROM ({CHECK_BUSINESS_RULES})"""

STAGING_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{n}' AS column_name, CAST(COUNT(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(COUNT(*) FILTER (WHERE {_isnan(n)}) AS BIGINT)" if t == "double" else "CAST(0 AS BIGINT)")
    + " AS nan_count, CAST(COUNT(*) AS BIGINT) AS total_rows FROM stg"
    for i, (n, t) in enumerate(STAGING_COLUMNS)
)

_ALL = ", ".join(STAGING_NAMES)

STAGING_EXACT_DUPLICATES = f"""
SELECT order_item_id, COUNT(*) AS copies FROM stg GROUP BY {_ALL} HAVING COUNT(*) >= 2"""

ORDER_ITEM_CONFLICTS = f"""
SELECT order_item_id, CAST(SUM(copies) AS BIGINT) AS lines, COUNT(*) AS versions
FROM (SELECT order_item_id, COUNT(*) AS copies FROM stg GROUP BY {_ALL})
GROUP BY order_item_id HAVING COUNT(*) >= 2"""

CUSTOMER_ATTRIBUTE_DRIFT = """
SELECT customer_id,
       COUNT(DISTINCT customer_segment) + MAX(CASE WHEN customer_segment IS NULL THEN 1 ELSE 0 END) AS segments,
       COUNT(DISTINCT customer_city) + MAX(CASE WHEN customer_city IS NULL THEN 1 ELSE 0 END) AS cities,
       CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT customer_id, customer_segment, customer_city, COUNT(*) AS n FROM stg
      WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_segment, customer_city)
GROUP BY customer_id HAVING COUNT(*) > 1"""

PRODUCT_PRICE_DRIFT = """
SELECT product_card_id, COUNT(DISTINCT product_price) AS prices, MIN(product_price) AS min_price,
       MAX(product_price) AS max_price, COUNT(*) AS lines
FROM stg WHERE product_card_id IS NOT NULL GROUP BY product_card_id HAVING COUNT(DISTINCT product_price) >= 2"""

CATEGORY_MISMATCH_LINES = """
SELECT category_id, product_category_id, COUNT(*) AS lines FROM stg
WHERE category_id IS NOT NULL AND product_category_id IS NOT NULL AND category_id <> product_category_id
GROUP BY category_id, product_category_id"""

ORPHAN_PRODUCT_LINES = f"""
SELECT product_card_id, COUNT(*) AS lines, {_money('sales')} AS sales FROM stg s
WHERE product_card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = s.product_card_id)
GROUP BY product_card_id"""

UNPARSED_ORDER_DATES = f"""
SELECT order_date AS raw_order_date, COUNT(*) AS lines FROM stg WHERE {_date('order_date')} IS NULL
GROUP BY order_date"""

RAW_DATE_PREVIEW = """
SELECT order_item_id, order_date, shipping_date FROM stg
ORDER BY order_item_id ASC NULLS LAST, order_date ASC NULLS LAST, shipping_date ASC NULLS LAST LIMIT 5"""

_RULES = [
    ("invalid_order_date", f"{_date('order_date')} IS NULL"),
    ("missing_customer_id", "customer_id IS NULL"),
    ("missing_order_id", "order_id IS NULL"),
    ("missing_product_id", "product_card_id IS NULL"),
    ("missing_region_key", "market IS NULL OR order_region IS NULL"),
    ("missing_shipping_key", "shipping_mode IS NULL OR delivery_status IS NULL"),
    ("negative_quantity", "order_item_quantity < 0"),
    ("negative_sales", "sales < 0"),
    ("profit_ratio_out_of_range",
     f"order_item_profit_ratio < -5 OR order_item_profit_ratio > 5 OR {_isnan('order_item_profit_ratio')}"),
]

EXTRACT_VALIDATION_QUARANTINE = (
    "SELECT order_item_id, reasons FROM (SELECT order_item_id, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {pred} THEN '{name}' END" for name, pred in _RULES)
    + "], lambda x: x IS NOT NULL)) AS reasons FROM stg) WHERE len(reasons) > 0"
)

LATEST_DELTAS = """
latest AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id
                               ORDER BY extract_date DESC, loaded_at DESC, file_name DESC, line_no DESC) AS _rn
  FROM extract_deltas) WHERE _rn = 1)"""

MERGED = f"""{LATEST_DELTAS},
merged AS (
  SELECT {_ALL} FROM supply_extract s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_item_id = s.order_item_id)
  UNION ALL SELECT {_ALL} FROM latest)"""

CUSTOMER_DIMENSION_UPSERT = """
SELECT * FROM dim_customer d WHERE NOT EXISTS (SELECT 1 FROM cust_latest u WHERE u.customer_id = d.customer_id)
UNION ALL SELECT * FROM cust_latest"""

CUST_LATEST = """
cust_latest AS (
  SELECT customer_id, customer_fname AS first_name, customer_lname AS last_name, customer_segment AS segment,
         customer_city AS city, customer_state AS state, customer_country AS country, customer_zipcode AS zipcode
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY extract_date DESC, loaded_at DESC, file_name DESC, line_no DESC) AS _rn
        FROM extract_deltas WHERE customer_id IS NOT NULL) WHERE _rn = 1)"""

CUSTOMER_DIMENSION_HISTORY = """
SELECT customer_id, CAST(row_number() OVER w AS INT) AS version, first_name, last_name, segment, city, state, country,
       zipcode, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT *, row_number() OVER v AS _n, lag(_text) OVER v AS _before
      FROM (SELECT *, CAST(row(first_name, last_name, segment, city, state, country, zipcode) AS VARCHAR) AS _text
            FROM (SELECT *, CAST(NULL AS DATE) AS valid_from FROM dim_customer UNION ALL
                  SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state,
                         customer_country, customer_zipcode, extract_date
                  FROM extract_deltas WHERE customer_id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date
                                             ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1))
      WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
WHERE _n = 1 OR _text <> _before
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_card_id AS p FROM supply_extract
           WHERE order_id IS NOT NULL AND product_card_id IS NOT NULL),
n AS (SELECT p, COUNT(*) AS orders FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS orders_together, ANY_VALUE(nx.orders) AS orders_a,
       ANY_VALUE(ny.orders) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM b)::DOUBLE / (ANY_VALUE(nx.orders) * ANY_VALUE(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY x.p, y.p"""

OFF_LIST_PRICE_SALES = """
WITH l AS (SELECT rowid_, product_card_id AS product_id, order_item_quantity AS q, order_item_product_price AS price,
                  CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                       THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS t
           FROM (SELECT *, row_number() OVER () AS rowid_ FROM supply_extract)),
v AS (SELECT l.*, c.product_price AS list_price FROM l JOIN product_catalog c
      ON c.product_id = l.product_id AND CAST(c.updated_at AS TIMESTAMP) <= l.t
      QUALIFY row_number() OVER (PARTITION BY rowid_ ORDER BY c.updated_at DESC, c.product_name NULLS LAST,
                                 c.category_id NULLS LAST, c.product_price NULLS LAST, c.product_status NULLS LAST) = 1)
SELECT product_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE price <> list_price) AS off_list_lines,
       CAST(SUM((price::VARCHAR::DECIMAL(18,6) - list_price::VARCHAR::DECIMAL(18,6)) * q) AS DOUBLE) AS price_gap
FROM v WHERE lower(price::VARCHAR) NOT LIKE '%nan' AND lower(list_price::VARCHAR) NOT LIKE '%nan' AND q IS NOT NULL
GROUP BY product_id"""

LANDED = "landed AS (SELECT DISTINCT ON (file_name, line_no) * FROM extract_deltas)"

LATE_ARRIVAL_REPORT = f"""
SELECT extract_date, COUNT(*) AS landed_lines, COUNT(od) AS parsed_lines,
       COUNT(*) FILTER (WHERE date_diff('day', od, extract_date) > 14) AS late_lines,
       CAST(MAX(date_diff('day', od, extract_date)) AS INT) AS max_lag_days
FROM (SELECT extract_date, {_date('order_date')} AS od FROM landed) GROUP BY extract_date ORDER BY extract_date"""

DELTA_FILE_AUDIT = """
SELECT file_name, MIN(ed) AS extract_date, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_lines,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (WHERE restated) AS restated_lines, COUNT(*) FILTER (WHERE NOT restated) AS new_lines,
       MIN(la) AS first_loaded_at
FROM (SELECT file_name, line_no, MIN(extract_date) AS ed, MIN(loaded_at) AS la, COUNT(*) AS copies,
             bool_or(EXISTS (SELECT 1 FROM supply_extract s WHERE s.order_item_id = d.order_item_id)) AS restated
      FROM extract_deltas d GROUP BY file_name, line_no)
GROUP BY file_name ORDER BY file_name"""

SHIPPING_OUTCOME_CHANGES = """
SELECT o.old_status, l.delivery_status AS new_status, COUNT(*) AS items
FROM (SELECT DISTINCT order_item_id, delivery_status AS old_status FROM supply_extract) o
JOIN latest l ON o.order_item_id = l.order_item_id
GROUP BY o.old_status, l.delivery_status"""

STREAM_MONTHLY_SALES = f"""
SELECT {_month(_date('order_date'))} AS month, COUNT(*) AS landed_lines, {_money('sales')} AS sales
FROM landed GROUP BY 1"""

STREAM_DELIVERY_STATUS_BY_DAY = """
SELECT extract_date, delivery_status, COUNT(*) AS landed_lines, CAST(SUM(late_delivery_risk) AS BIGINT) AS late_lines
FROM landed GROUP BY extract_date, delivery_status"""

DIM_PRODUCT_FROM_CATALOG = """
SELECT product_id, product_name, category_id, product_price, product_status FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, product_name NULLS LAST,
                               category_id NULLS LAST, product_price NULLS LAST, product_status NULLS LAST) AS _rn
  FROM product_catalog) WHERE _rn = 1"""

FACT_ORDERS_WITH_CATALOG = f"""
SELECT s.order_id, s.customer_id, c.product_id, s.category_id, sh.shipping_id, r.region_id,
       {_date('s.order_date')} AS order_date, s.order_item_quantity AS quantity, s.sales,
       s.order_item_discount AS discount, s.order_profit_per_order AS profit,
       s.order_item_profit_ratio AS profit_ratio, s.delivery_status, s.late_delivery_risk
FROM stg s
LEFT JOIN ({DIM_PRODUCT_FROM_CATALOG}) c ON s.product_card_id = c.product_id
LEFT JOIN dim_shipping sh ON s.shipping_mode = sh.shipping_mode AND s.delivery_status = sh.delivery_status
LEFT JOIN dim_region r ON s.market = r.market AND s.order_region = r.region"""

_FACT_COLS = ("order_id, customer_id, product_id, category_id, shipping_id, region_id, order_date, quantity, sales, "
              "discount, profit, profit_ratio, delivery_status, late_delivery_risk")

PUBLISHED_VIEW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({body})"
    for name, body in [("sales_summary", SALES_SUMMARY), ("customer_analysis", CUSTOMER_ANALYSIS),
                       ("region_performance", REGION_PERFORMANCE), ("shipping_performance", SHIPPING_PERFORMANCE)]
)

FACT_ROWS_BY_MONTH = f"SELECT {_month('order_date')} AS month, COUNT(*) AS rows FROM fact_orders GROUP BY 1"

SHIPPING_MODE_MONTHLY_DELAY = f"""
SELECT {_month(_date('order_date'))} AS month, shipping_mode, COUNT(*) AS lines,
       AVG(CAST(days_for_shipping_real - days_for_shipment_scheduled AS DOUBLE)) AS avg_delay_days,
       AVG(CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1.0 ELSE 0.0 END) AS late_share
FROM stg WHERE shipping_mode IS NOT NULL AND days_for_shipping_real IS NOT NULL
  AND days_for_shipment_scheduled IS NOT NULL
GROUP BY 1, 2 ORDER BY month ASC NULLS LAST, shipping_mode ASC NULLS LAST"""

CUSTOMER_REPEAT_RATE = f"""
SELECT c.segment, COUNT(*) AS customers, COUNT(*) FILTER (WHERE p.months >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE p.months >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM (SELECT customer_id, COUNT(DISTINCT {_month('order_date')}) AS months FROM fact_orders
      WHERE customer_id IS NOT NULL GROUP BY customer_id) p
JOIN dim_customer c ON p.customer_id = c.customer_id
GROUP BY c.segment ORDER BY segment ASC NULLS LAST"""

SALES_WITH_SUBTOTALS = f"""
SELECT CASE GROUPING(market, region, month) WHEN 7 THEN 'total' WHEN 3 THEN 'market' WHEN 1 THEN 'region'
            WHEN 6 THEN 'month' WHEN 2 THEN 'market_month' WHEN 0 THEN 'region_month' END AS level,
       market, region, month, {_money('sales')} AS revenue, {_money('profit')} AS profit, COUNT(DISTINCT order_id) AS orders
FROM (SELECT r.market, r.region, {_month('f.order_date')} AS month, f.sales, f.profit, f.order_id
      FROM fact_orders f JOIN dim_region r ON f.region_id = r.region_id)
GROUP BY GROUPING SETS ((), (market), (market, region), (month), (market, month), (market, region, month))"""

REORDER_WAITING_TIME = f"""
WITH days AS (SELECT DISTINCT customer_id, {_date('order_date')} AS day FROM supply_extract WHERE customer_id IS NOT NULL),
waits AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following, max(day) OVER () AS last
          FROM days WHERE day IS NOT NULL),
lengths AS (SELECT date_diff('day', day, coalesce(following, last)) AS days, following IS NOT NULL AS returned FROM waits),
rows AS (SELECT l.days, (SELECT COUNT(*) FROM lengths w WHERE w.days >= l.days) AS waiting, COUNT(*) AS returned
         FROM lengths l WHERE returned GROUP BY l.days)
SELECT days, waiting, returned, (SELECT product(1 - r.returned / r.waiting) FROM rows r WHERE r.days <= rows.days) FROM rows"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_card_id AS product FROM supply_extract
                           WHERE order_id IS NOT NULL AND product_card_id IS NOT NULL),
sets AS (SELECT order_id, [product] AS products FROM baskets
         UNION ALL SELECT s.order_id, list_append(s.products, b.product) FROM sets s JOIN baskets b
         ON s.order_id = b.order_id AND b.product > s.products[-1])
SELECT products, COUNT(*) FROM sets WHERE len(products) >= 3 GROUP BY products
HAVING COUNT(*) * 20000 >= (SELECT COUNT(DISTINCT order_id) FROM baskets)"""

CARRIER_PROMISE_SCORECARD = f"""
WITH lines AS (SELECT order_id, {_date('order_date')} + days_for_shipping_real AS arrived FROM supply_extract
               WHERE delivery_status IS DISTINCT FROM 'Cancelled'),
orders AS (SELECT upper(trim(carrier, ' ')) AS carrier, coalesce(warehouse, '-') AS warehouse, max(arrived) > any_value(promised_date) AS broken
           FROM lines JOIN order_dispatch USING (order_id) WHERE arrived IS NOT NULL AND promised_date IS NOT NULL
           GROUP BY order_id, carrier, warehouse),
rates AS (SELECT warehouse, avg(broken::INT) AS rate FROM orders GROUP BY warehouse)
SELECT carrier, COUNT(*), SUM(broken::INT)::BIGINT, SUM(rate), SUM(broken::INT) / nullif(SUM(rate), 0)
FROM orders JOIN rates USING (warehouse) GROUP BY carrier"""

PURCHASE_FUNNEL = """
WITH steps AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
clicks AS (SELECT v.user_id, v.ts AS viewed, c.ts AS clicked FROM steps v JOIN steps c ON v.user_id = c.user_id
           AND v.event_type = 'view' AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR),
buys AS (SELECT c.user_id, min(date_diff('microsecond', viewed, p.ts)) AS micros FROM clicks c JOIN steps p ON c.user_id = p.user_id
         AND p.event_type = 'purchase' AND p.ts > clicked AND p.ts <= viewed + INTERVAL 24 HOUR GROUP BY c.user_id)
SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM buys) THEN 3 WHEN user_id IN (SELECT user_id FROM clicks) THEN 2
                     WHEN bool_or(event_type = 'view') THEN 1 ELSE 0 END, any_value(micros) / 1e6
FROM steps LEFT JOIN buys USING (user_id) GROUP BY user_id"""

STREAM_USER_SESSIONS = """
WITH marked AS (SELECT user_id, ts, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens
                FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT user_id, ts, SUM(opens::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts), max(ts), COUNT(*) FROM numbered GROUP BY user_id, visit"""

STREAM_CLICK_PURCHASES = """
SELECT c.user_id, c.event_id, c.ts, p.event_id, p.ts, p.value FROM events c JOIN events p
ON c.user_id = p.user_id AND c.event_type = 'click' AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR"""

STATEMENTS: dict[str, str] = {
    "build_dim_customer": _with("SELECT * FROM dim_customer"),
    "build_dim_category": _with("SELECT * FROM dim_category"),
    "build_dim_product": _with("SELECT * FROM dim_product"),
    "build_dim_shipping": _with("SELECT * FROM dim_shipping"),
    "build_dim_region": _with("SELECT * FROM dim_region"),
    "build_dim_date": _with("SELECT * FROM dim_date"),
    "build_fact_orders": _with(f"SELECT {_FACT_COLS} FROM fact_orders"),
    "build_dim_product_from_catalog": _with(DIM_PRODUCT_FROM_CATALOG),
    "fact_orders_with_catalog": _with(FACT_ORDERS_WITH_CATALOG),
    "sales_summary": _with(SALES_SUMMARY),
    "customer_analysis": _with(CUSTOMER_ANALYSIS),
    "region_performance": _with(REGION_PERFORMANCE),
    "shipping_performance": _with(SHIPPING_PERFORMANCE),
    "kpi_totals": _with(KPI_TOTALS),
    "monthly_revenue_trend": _with(MONTHLY_REVENUE_TREND),
    "segment_revenue": _with(SEGMENT_REVENUE),
    "top_regions": _with(TOP_REGIONS),
    "kpi_labels": _with(KPI_LABELS),
    "monthly_region_revenue": _with(MONTHLY_REGION_REVENUE),
    "monthly_shipping_late_rate": _with(MONTHLY_SHIPPING_LATE_RATE),
    "quarterly_sales": _with(QUARTERLY_SALES),
    "category_performance": _with(CATEGORY_PERFORMANCE),
    "department_performance": _with(DEPARTMENT_PERFORMANCE),
    "product_performance": _with(PRODUCT_PERFORMANCE),
    "top_products_by_revenue": _with(TOP_PRODUCTS_BY_REVENUE),
    "top_customers_by_revenue": _with(TOP_CUSTOMERS_BY_REVENUE),
    "top_products_per_category": _with(TOP_PRODUCTS_PER_CATEGORY),
    "market_segment_revenue": _with(MARKET_SEGMENT_REVENUE),
    "delivery_status_breakdown": _with(DELIVERY_STATUS_BREAKDOWN),
    "shipping_delay_by_mode": _with(SHIPPING_DELAY_BY_MODE),
    "late_delivery_by_region": _with(LATE_DELIVERY_BY_REGION),
    "order_totals": _with(ORDER_TOTALS),
    "customer_order_history": _with(CUSTOMER_ORDER_HISTORY),
    "check_row_counts": _with(STAR_TABLE_COUNTS),
    "check_nulls": _with(CHECK_NULLS),
    "check_duplicate_keys": _with(CHECK_DUPLICATE_KEYS),
    "check_business_rules": _with(CHECK_BUSINESS_RULES),
    "quality_report": _with(QUALITY_REPORT),
    "staging_null_profile": _with(STAGING_NULL_PROFILE),
    "staging_exact_duplicates": _with(STAGING_EXACT_DUPLICATES),
    "order_item_conflicts": _with(ORDER_ITEM_CONFLICTS),
    "customer_attribute_drift": _with(CUSTOMER_ATTRIBUTE_DRIFT),
    "product_price_drift": _with(PRODUCT_PRICE_DRIFT),
    "category_mismatch_lines": _with(CATEGORY_MISMATCH_LINES),
    "orphan_product_lines": _with(ORPHAN_PRODUCT_LINES),
    "unparsed_order_dates": _with(UNPARSED_ORDER_DATES),
    "raw_date_preview": _with(RAW_DATE_PREVIEW),
    "extract_validation_quarantine": _with(EXTRACT_VALIDATION_QUARANTINE),
    "incremental_staging_merge": f"WITH {MERGED} SELECT * FROM merged",
    "incremental_fact_refresh": _with(f"SELECT {_FACT_COLS} FROM fact_orders", src="merged", extra=MERGED),
    "customer_dimension_upsert": _with(CUSTOMER_DIMENSION_UPSERT, extra=CUST_LATEST),
    "customer_dimension_history": _with(CUSTOMER_DIMENSION_HISTORY),
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "off_list_price_sales": OFF_LIST_PRICE_SALES,
    "late_arrival_report": _with(LATE_ARRIVAL_REPORT, extra=LANDED),
    "delta_file_audit": _with(DELTA_FILE_AUDIT),
    "shipping_outcome_changes": _with(SHIPPING_OUTCOME_CHANGES, extra=LATEST_DELTAS),
    "stream_deltas_to_staging": f"WITH {LANDED} SELECT * FROM landed",
    "stream_monthly_sales": _with(STREAM_MONTHLY_SALES, extra=LANDED),
    "stream_delivery_status_by_day": _with(STREAM_DELIVERY_STATUS_BY_DAY, extra=LANDED),
    "shipping_mode_monthly_delay": _with(SHIPPING_MODE_MONTHLY_DELAY),
    "customer_repeat_rate": _with(CUSTOMER_REPEAT_RATE),
    "sales_with_subtotals": _with(SALES_WITH_SUBTOTALS),
    "reorder_waiting_time": REORDER_WAITING_TIME,
    "frequent_product_sets": FREQUENT_PRODUCT_SETS,
    "carrier_promise_scorecard": CARRIER_PROMISE_SCORECARD,
    "purchase_funnel": PURCHASE_FUNNEL,
    "stream_user_sessions": STREAM_USER_SESSIONS,
    "stream_click_purchases": STREAM_CLICK_PURCHASES,
}
