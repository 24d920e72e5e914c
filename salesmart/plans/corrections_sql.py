"""Reference SQL (DuckDB) for corrections; each continues ``LOADED_TABLES_SQL``."""

_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _comparable(column: str) -> str:
    return f"regexp_replace(regexp_replace(lower({column}), '^{_SPACE}|{_SPACE}$', '', 'g'), '{_SPACE}', '_', 'g')"


# Every mistyped id against every listed one.
_SUGGESTED = f"""
listed AS (SELECT product_id AS candidate, {_comparable("product_id")} AS c FROM kept_products),
typed AS (SELECT DISTINCT product_id, {_comparable("product_id")} AS t FROM texts
          WHERE regexp_replace(product_id, '{_SPACE}', '', 'g') <> '' AND product_id NOT IN (SELECT product_id FROM kept_products)),
near AS (SELECT product_id, candidate, levenshtein(t, c) AS distance FROM typed JOIN listed
         ON split_part(t, '_', -1) = split_part(c, '_', -1) WHERE levenshtein(t, c) <= 2),
suggested AS (
  SELECT product_id, min(candidate) AS suggested_product_id, min(distance) AS distance
  FROM (SELECT *, min(distance) OVER (PARTITION BY product_id) AS least FROM near)
  WHERE distance = least GROUP BY product_id HAVING count(*) = 1)"""

REPAIR_PRODUCT_IDS_SQL = f""",
texts AS (SELECT product_id FROM sales_lines UNION ALL SELECT product_id FROM order_requests
          UNION ALL SELECT product_id FROM incoming_lines),{_SUGGESTED}
SELECT t.product_id, suggested_product_id, CAST(distance AS INTEGER) AS distance,
       (SELECT count(*) FROM sales_lines x WHERE x.product_id = t.product_id) AS in_sales_lines,
       (SELECT count(*) FROM order_requests x WHERE x.product_id = t.product_id) AS in_order_requests,
       (SELECT count(*) FROM incoming_lines x WHERE x.product_id = t.product_id) AS in_incoming_lines
FROM typed t LEFT JOIN suggested s ON t.product_id = s.product_id"""

_CORRECTED = """
later AS (
  SELECT order_id, arg_max(order_date, source_row) FILTER (order_date IS NOT NULL) AS new_date,
         arg_max(order_time, source_row) FILTER (order_time IS NOT NULL) AS new_time
  FROM load_sales_orders WHERE reason = 'duplicate_key' GROUP BY order_id),
final AS (
  SELECT o.order_id, o.order_date AS old_order_date, o.order_time AS old_order_time,
         coalesce(l.new_date, o.order_date) AS order_date, coalesce(l.new_time, o.order_time) AS order_time
  FROM kept_orders o LEFT JOIN later l ON o.order_id = l.order_id)"""

APPLY_HEADER_CORRECTIONS_SQL = f""",{_CORRECTED}
SELECT *, CASE WHEN month(order_date) IN (12, 1, 2) THEN 'winter' WHEN month(order_date) IN (3, 4, 5) THEN 'spring'
               WHEN month(order_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CASE WHEN order_time BETWEEN '10:00:00' AND '23:00:00' THEN 1 ELSE 0 END AS working_hours,
       (SELECT count(*) FROM kept_lines l WHERE l.order_id = final.order_id) AS lines
FROM final WHERE order_date IS DISTINCT FROM old_order_date OR order_time IS DISTINCT FROM old_order_time"""

REPLAY_REJECTED_REQUESTS_SQL = f""",
req AS (SELECT DISTINCT request_id, product_id, quantity, requested_at FROM order_requests),
texts AS (SELECT product_id FROM req),{_SUGGESTED},
stamped AS (SELECT *, strftime(requested_at, '%H:%M:%S') AS t, row_number() OVER (ORDER BY request_id) AS first_r FROM req),
taken AS (SELECT * FROM stamped WHERE product_id IN (SELECT product_id FROM kept_products) AND t BETWEEN '10:00:00' AND '23:00:00'),
bases AS (SELECT coalesce((SELECT max(order_id) FROM kept_orders), 0) + coalesce((SELECT max(first_r) FROM taken), 0) AS mo,
                 coalesce((SELECT max(line_id) FROM kept_lines), 0) + coalesce((SELECT max(first_r) FROM taken), 0) AS ml),
replayed AS (SELECT *, row_number() OVER (ORDER BY request_id) AS r FROM stamped JOIN suggested USING (product_id))
SELECT request_id, product_id AS requested_product_id, suggested_product_id AS product_id, quantity,
       mo + r AS order_id, ml + r AS line_id, CAST(requested_at AS DATE) AS order_date, t AS order_time,
       CASE WHEN t BETWEEN '10:00:00' AND '23:00:00' THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN t BETWEEN '10:00:00' AND '23:00:00' THEN NULL ELSE 'outside_working_hours' END AS reason
FROM replayed, bases"""
