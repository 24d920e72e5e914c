"""Reference SQL (DuckDB) for the data-quality reports; each continues ``LOADED_TABLES_SQL``."""

OFF_HOURS_ORDER_AUDIT_SQL = """
SELECT o.order_id, o.order_date, o.order_time_raw, o.order_time,
       CASE WHEN o.order_time_raw IS NULL THEN 'missing' WHEN o.order_time IS NULL THEN 'unparseable'
            WHEN o.order_time < '10:00:00' THEN 'before_open' ELSE 'after_close' END AS issue,
       coalesce(l.n, 0) AS lines
FROM kept_orders o LEFT JOIN (SELECT order_id, count(*) AS n FROM kept_lines GROUP BY order_id) l
  ON o.order_id = l.order_id
WHERE o.order_time IS NULL OR NOT (o.order_time BETWEEN '10:00:00' AND '23:00:00')"""

QUANTITY_ANOMALY_REPORT_SQL = """
SELECT line_id, order_id, product_id, quantity,
       CASE WHEN quantity IS NULL THEN 'missing' WHEN quantity <= 0 THEN 'non_positive' ELSE 'large' END AS issue
FROM kept_lines WHERE quantity IS NULL OR quantity <= 0 OR quantity >= 10"""

REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'lines_without_order' AS check_name, count(*) AS violations FROM kept_lines l
  WHERE NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'lines_unknown_product', count(*) FROM kept_lines l
  WHERE NOT EXISTS (SELECT 1 FROM kept_products p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'orders_without_lines', count(*) FROM kept_orders o
  WHERE NOT EXISTS (SELECT 1 FROM kept_lines l WHERE l.order_id = o.order_id)
UNION ALL
SELECT 'products_unknown_type', count(*) FROM kept_products p
  WHERE NOT EXISTS (SELECT 1 FROM kept_types t WHERE t.type_id = p.type_id)"""


def _dups(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, sum(n) AS copies,
       count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING sum(n) >= 2"""


DUPLICATE_KEY_REPORT_SQL = "\n" + "\nUNION ALL\n".join([
    _dups("products", "product_id"), _dups("product_types", "type_id"),
    _dups("sales_orders", "order_id"), _dups("sales_lines", "line_id")])

NEXT_FREE_IDS_SQL = """
SELECT coalesce((SELECT max(order_id) FROM sales_orders), 0) + 1 AS next_order_id,
       coalesce((SELECT max(line_id) FROM sales_lines), 0) + 1 AS next_line_id"""


def _late(table: str, id_column: str) -> str:
    return f"""SELECT '{table}' AS table_name, source_row, {id_column} AS row_id, requested_at, high_water,
       (epoch_us(high_water) - epoch_us(requested_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, max(requested_at) OVER (ORDER BY source_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS high_water
      FROM (SELECT *, row_number() OVER () AS source_row FROM {table}))
WHERE (epoch_us(high_water) - epoch_us(requested_at)) > 3600000000"""


LATE_ARRIVAL_REPORT_SQL = "\n" + _late("order_requests", "request_id") + "\nUNION ALL\n" + _late(
    "incoming_lines", "line_id")
