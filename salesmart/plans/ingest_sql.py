"""Reference SQL (DuckDB) for the ingest rules; each continues ``LOADED_TABLES_SQL``."""

from salesmart.plans.loads_sql import BUILD_SALES_FACT_SQL

_INCOMING = "il AS (SELECT *, row_number() OVER () AS source_row FROM incoming_lines)"
_STAMP = "strftime({0}, '%H:%M:%S')"
_OUTSIDE = "({0} IS NULL OR NOT ({0} BETWEEN '10:00:00' AND '23:00:00'))"

REJECT_UNKNOWN_PRODUCTS_SQL = f""", {_INCOMING}
SELECT il.source_row, il.line_id, il.product_id,
       CASE WHEN p.product_id IS NULL THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason
FROM il LEFT JOIN kept_products p ON il.product_id = p.product_id"""

REJECT_OFF_HOURS_SQL = f""", {_INCOMING},
firsts AS (SELECT order_id, arg_min(requested_at, source_row) AS first_at FROM il
           WHERE order_id IS NOT NULL GROUP BY order_id),
timed AS (
  SELECT il.source_row, il.line_id, il.order_id,
         CASE WHEN o.order_id IS NOT NULL THEN o.order_time ELSE {_STAMP.format("f.first_at")} END AS order_time
  FROM il LEFT JOIN kept_orders o ON il.order_id = o.order_id LEFT JOIN firsts f ON il.order_id = f.order_id
  WHERE il.order_id IS NOT NULL)
SELECT *, CASE WHEN {_OUTSIDE.format("order_time")} THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN {_OUTSIDE.format("order_time")} THEN 'outside_working_hours' END AS reason
FROM timed"""

BACKFILL_ORDER_HEADERS_SQL = f""", {_INCOMING}
SELECT order_id, CAST(arg_min(requested_at, source_row) AS DATE) AS order_date,
       {_STAMP.format("arg_min(requested_at, source_row)")} AS order_time, count(*) AS lines
FROM il WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.order_id = il.order_id)
GROUP BY order_id"""

JUDGED_LINES = f"""{_INCOMING},
chk AS (
  SELECT il.*,
         CASE WHEN il.order_id IS NULL THEN 'null_order_id'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN il.line_id IS NULL OR kl.line_id IS NOT NULL
                   OR il.source_row <> min(il.source_row) OVER (PARTITION BY il.line_id) THEN 'invalid_line_id'
         END AS early
  FROM il LEFT JOIN kept_products p ON il.product_id = p.product_id
  LEFT JOIN (SELECT line_id FROM kept_lines) kl ON il.line_id = kl.line_id),
firsts AS (SELECT order_id, arg_min(requested_at, source_row) AS first_at, min(source_row) AS first_row
           FROM chk WHERE early IS NULL GROUP BY order_id),
j AS (
  SELECT c.*, o.order_id IS NOT NULL AS has_header, f.first_row,
         CASE WHEN o.order_id IS NOT NULL THEN o.order_date ELSE CAST(f.first_at AS DATE) END AS odate,
         CASE WHEN o.order_id IS NOT NULL THEN o.order_time ELSE {_STAMP.format("f.first_at")} END AS otime
  FROM chk c LEFT JOIN kept_orders o ON c.order_id = o.order_id LEFT JOIN firsts f ON c.order_id = f.order_id),
r AS (SELECT *, coalesce(early, CASE WHEN {_OUTSIDE.format("otime")} THEN 'outside_working_hours' END) AS reason
      FROM j)"""

INGEST_INCOMING_LINES_SQL = f""", {JUDGED_LINES}
SELECT source_row, line_id, order_id, odate AS order_date, otime AS order_time,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       reason IS NULL AND NOT has_header AND source_row = first_row AS new_header
FROM r"""

_NUMBERED_REQUESTS = f""",
req AS (SELECT request_id, product_id, quantity, requested_at, min(place) AS place
        FROM (SELECT *, row_number() OVER () AS place FROM order_requests) GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (ORDER BY {{order}}) AS r FROM req),
mx AS (SELECT coalesce((SELECT max(order_id) FROM kept_orders), 0) AS mo,
              coalesce((SELECT max(line_id) FROM kept_lines), 0) AS ml),
judged AS (
  SELECT n.*, {_STAMP.format("n.requested_at")} AS t,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN NOT ({_STAMP.format("n.requested_at")} BETWEEN '10:00:00' AND '23:00:00')
              THEN 'outside_working_hours' END AS reason
  FROM numbered n LEFT JOIN kept_products p ON n.product_id = p.product_id)
SELECT request_id, mo + r AS order_id, ml + r AS line_id, product_id, quantity,
       CAST(requested_at AS DATE) AS order_date, t AS order_time,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM judged, mx"""
INGEST_ORDER_REQUESTS_SQL = _NUMBERED_REQUESTS.format(order="request_id")

# The text round trip must give exactly the fact table built from the tables.
CSV_ROUND_TRIP_FACT_SQL = BUILD_SALES_FACT_SQL

REFRESH_MARTS_SQL = """,
top_names AS (
  SELECT name FROM (SELECT name, sum(quantity) AS q FROM sales_fact GROUP BY name)
  ORDER BY q DESC NULLS LAST, name ASC NULLS FIRST LIMIT 5)
SELECT 'ingredient_share_by_month' AS mart,
       (SELECT count(*) FROM (SELECT DISTINCT order_year, order_month FROM sales_fact)) AS row_count
UNION ALL SELECT 'busiest_times', (SELECT count(*) FROM (
  SELECT DISTINCT dayofweek(order_date), substr(order_time, 1, 2) FROM sales_fact))
UNION ALL SELECT 'seasonal_top_products', (SELECT count(*) FROM (
  SELECT DISTINCT name, season FROM sales_fact WHERE name IN (SELECT name FROM top_names WHERE name IS NOT NULL)))
UNION ALL SELECT 'price_quantity', (SELECT count(*) FROM (SELECT DISTINCT name FROM sales_fact))"""


# Streaming runs must end with exactly the batch results; requests are numbered as they arrive.
STREAM_INGEST_LINES_SQL = INGEST_INCOMING_LINES_SQL
STREAM_ORDER_REQUESTS_SQL = _NUMBERED_REQUESTS.format(order="place")

STREAM_BUSIEST_TIMES_SQL = f""", {JUDGED_LINES},
cells AS (
  SELECT order_id, order_date, order_time FROM sales_fact
  UNION ALL SELECT order_id, odate, otime FROM r WHERE reason IS NULL)
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week, CAST(substr(order_time, 1, 2) AS INTEGER) AS order_hour,
       CASE WHEN CAST(substr(order_time, 1, 2) AS INTEGER) BETWEEN 12 AND 14 THEN 'Lunch'
            WHEN CAST(substr(order_time, 1, 2) AS INTEGER) BETWEEN 18 AND 20 THEN 'Dinner' ELSE 'Other' END
         AS time_period,
       count(*) AS order_count, count(DISTINCT order_id) AS distinct_orders
FROM cells GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

STREAM_DEDUP_REQUESTS_SQL = """
SELECT DISTINCT request_id, product_id, quantity, requested_at FROM order_requests"""

_JUDGED_REQUESTS = """,
req AS (SELECT DISTINCT request_id, product_id, quantity, requested_at FROM order_requests),
judged AS (
  SELECT q.*, p.price, date_trunc('hour', q.requested_at) AS window_start,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN NOT (strftime(q.requested_at, '%H:%M:%S') BETWEEN '10:00:00' AND '23:00:00')
              THEN 'outside_working_hours' END AS reason
  FROM req q LEFT JOIN kept_products p ON q.product_id = p.product_id)"""

STREAM_HOURLY_SALES_SQL = _JUDGED_REQUESTS + """
SELECT window_start, count(*) AS requests, sum(quantity) AS quantity,
       CAST(sum(CAST(price AS DECIMAL(12,2)) * quantity) AS DOUBLE) AS revenue
FROM judged WHERE reason IS NULL GROUP BY window_start"""

STREAM_REJECT_MONITOR_SQL = _JUDGED_REQUESTS + """
SELECT window_start, reason, count(*) AS rejected FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""
