"""Reference SQL (DuckDB dialect) for the load rules and the fact table.

Used by the tests to check the Spark plans against an independent engine.
Each statement reads the exported tables as views named after them. File
order is the scan order of each view (``row_number() OVER ()``).
"""


def pct_sql(part: str, total: str, factor: int = 100, scale: int = 4) -> str:
    """``factor * part / total`` rounded half away from zero, exactly; NULL on a zero total."""
    k = factor * 10 ** scale
    p, t = f"CAST(({part}) AS HUGEINT)", f"CAST(({total}) AS HUGEINT)"
    return (f"CASE WHEN {t} <> 0 THEN CAST(sign({p}) * sign({t}) * "
            f"((2 * abs({p}) * {k} + abs({t})) // (2 * abs({t}))) AS DOUBLE) / {10 ** scale} END")


def money_sql(price: str = "price", quantity: str = "quantity") -> str:
    """Sum of price times quantity, exact to the cent, as double."""
    return f"CAST(sum(CAST({price} AS DECIMAL(12,2)) * {quantity}) AS DOUBLE)"


NORMALIZED_TIME_SQL = """CASE WHEN regexp_full_match(t0, '\\d{1,2}:\\d{1,2}:\\d{1,2}')
          AND TRY_CAST(split_part(t0, ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(t0, ':', 2) AS INTEGER) <= 59
          AND TRY_CAST(split_part(t0, ':', 3) AS INTEGER) <= 59
     THEN lpad(split_part(t0, ':', 1), 2, '0') || ':' || lpad(split_part(t0, ':', 2), 2, '0')
          || ':' || lpad(split_part(t0, ':', 3), 2, '0') END"""


def _audit(table: str, key: str, widths: dict[str, int], columns: str) -> str:
    too_long = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in widths.items())
    pre = f"CASE WHEN {key} IS NULL THEN 'null_key'" + (f" WHEN {too_long} THEN 'too_long'" if widths else "") + " END"
    return f"""(
  SELECT {columns}, CASE WHEN reason IS NULL THEN 'kept' ELSE 'rejected' END AS status, reason FROM (
    SELECT {columns},
      coalesce(pre, CASE WHEN source_row <> min(CASE WHEN pre IS NULL THEN source_row END)
                               OVER (PARTITION BY {key}) THEN 'duplicate_key' END) AS reason
    FROM (SELECT *, {pre} AS pre FROM {table}_rows)))"""


# The four load outputs and the fact table, as a WITH list that query
# statements continue.
LOADED_TABLES_SQL = f"""WITH
products_rows AS (SELECT *, row_number() OVER () AS source_row FROM products),
product_types_rows AS (SELECT *, row_number() OVER () AS source_row FROM product_types),
sales_orders_rows AS (
  SELECT source_row, order_id, order_date, order_time AS order_time_raw, {NORMALIZED_TIME_SQL} AS order_time
  FROM (SELECT *, regexp_replace(order_time, '\\s', '', 'g') AS t0,
               row_number() OVER () AS source_row FROM sales_orders)),
sales_lines_rows AS (SELECT *, row_number() OVER () AS source_row FROM sales_lines),
load_products AS {_audit("products", "product_id", {"product_id": 50, "type_id": 50, "size": 20},
                          "source_row, product_id, type_id, size, price")},
load_product_types AS {_audit("product_types", "type_id", {"type_id": 50, "name": 100, "category": 50},
                               "source_row, type_id, name, category, ingredients")},
load_sales_orders AS {_audit("sales_orders", "order_id", {},
                              "source_row, order_id, order_date, order_time_raw, order_time")},
load_sales_lines AS {_audit("sales_lines", "line_id", {},
                             "source_row, line_id, order_id, product_id, quantity")},
kept_products AS (SELECT product_id, type_id, size, price FROM load_products WHERE status = 'kept'),
kept_types AS (SELECT type_id, name, category, ingredients FROM load_product_types WHERE status = 'kept'),
kept_orders AS (SELECT order_id, order_date, order_time, order_time_raw FROM load_sales_orders WHERE status = 'kept'),
kept_lines AS (SELECT line_id, order_id, product_id, quantity FROM load_sales_lines WHERE status = 'kept'),
menu AS (
  SELECT p.product_id, p.type_id, p.size, p.price, t.name, t.category, t.ingredients,
         CASE WHEN strip_accents(lower(t.ingredients)) LIKE '%olives%' THEN 1 ELSE 0 END AS has_ingredient
  FROM kept_products p LEFT JOIN kept_types t ON p.type_id = t.type_id),
sales_fact AS (
  SELECT o.order_id, o.order_date, o.order_time, l.line_id, l.quantity, l.product_id, m.type_id, m.size,
         m.price, m.name, m.category, m.ingredients,
         CASE WHEN month(o.order_date) IN (12, 1, 2) THEN 'winter'
              WHEN month(o.order_date) IN (3, 4, 5) THEN 'spring'
              WHEN month(o.order_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
         CASE WHEN o.order_time BETWEEN '10:00:00' AND '23:00:00' THEN 1 ELSE 0 END AS working_hours,
         coalesce(m.has_ingredient, 0) AS has_ingredient,
         CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month
  FROM kept_lines l JOIN kept_orders o ON l.order_id = o.order_id
  LEFT JOIN menu m ON l.product_id = m.product_id)"""

LOAD_PRODUCTS_SQL = "SELECT * FROM load_products"
LOAD_PRODUCT_TYPES_SQL = "SELECT * FROM load_product_types"
LOAD_SALES_ORDERS_SQL = "SELECT * FROM load_sales_orders"
LOAD_SALES_LINES_SQL = "SELECT * FROM load_sales_lines"
BUILD_SALES_FACT_SQL = "SELECT * FROM sales_fact"

NORMALIZE_ORDER_TIMES_SQL = """
SELECT source_row, order_id, order_time_raw, order_time, CAST(substr(order_time, 1, 2) AS INTEGER) AS order_hour,
       CASE WHEN order_time BETWEEN '10:00:00' AND '23:00:00' THEN 1 ELSE 0 END AS working_hours,
       CASE WHEN CAST(substr(order_time, 1, 2) AS INTEGER) BETWEEN 12 AND 14 THEN 'Lunch'
            WHEN CAST(substr(order_time, 1, 2) AS INTEGER) BETWEEN 18 AND 20 THEN 'Dinner' ELSE 'Other' END
         AS time_period,
       NOT (order_time_raw IS NOT NULL AND order_time IS NULL) AS parse_ok
FROM sales_orders_rows"""
