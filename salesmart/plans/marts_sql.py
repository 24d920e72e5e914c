"""Reference SQL (DuckDB) for the marts; each continues ``LOADED_TABLES_SQL``."""

from salesmart.plans.loads_sql import money_sql, pct_sql

_DOW = "CAST(dayofweek(order_date) + 1 AS INTEGER)"
_HOUR = "CAST(substr(order_time, 1, 2) AS INTEGER)"
_PERIOD = """CASE WHEN h BETWEEN 12 AND 14 THEN 'Lunch' WHEN h BETWEEN 18 AND 20 THEN 'Dinner' ELSE 'Other' END"""

INGREDIENT_SHARE_BY_MONTH_SQL = f"""
SELECT order_year, order_month, {pct_sql("coalesce(w, 0)", "t")} AS pct_with,
       {pct_sql("coalesce(wo, 0)", "t")} AS pct_without
FROM (SELECT order_year, order_month, sum(CASE WHEN has_ingredient = 1 THEN quantity END) AS w,
             sum(CASE WHEN has_ingredient = 0 THEN quantity END) AS wo, sum(quantity) AS t
      FROM sales_fact GROUP BY ALL)
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""

BUSIEST_TIMES_SQL = f"""
SELECT d AS day_of_week, h AS order_hour, {_PERIOD} AS time_period, count(*) AS order_count,
       count(DISTINCT order_id) AS distinct_orders
FROM (SELECT {_DOW} AS d, {_HOUR} AS h, order_id FROM sales_fact)
GROUP BY d, h ORDER BY d NULLS FIRST, h NULLS FIRST"""

_TOP_NAMES = """top_names AS (
  SELECT name FROM (SELECT name, sum(quantity) AS q FROM sales_fact GROUP BY name)
  ORDER BY q DESC NULLS LAST, name ASC NULLS FIRST LIMIT 5)"""

SEASONAL_TOP_PRODUCTS_SQL = f""", {_TOP_NAMES},
seasonal AS (
  SELECT name, season, sum(quantity) AS total_quantity FROM sales_fact
  WHERE name IN (SELECT name FROM top_names WHERE name IS NOT NULL) GROUP BY name, season)
SELECT * FROM seasonal ORDER BY name, season"""

PRICE_QUANTITY_SQL = """
SELECT name, avg(price) AS average_price, sum(quantity) AS total_quantity FROM sales_fact GROUP BY name"""

PRICE_QUANTITY_CORRELATION_SQL = f""",
pq AS (SELECT avg(price) AS x, CAST(sum(quantity) AS DOUBLE) AS y FROM sales_fact GROUP BY name),
m AS (SELECT avg(x) AS mx, avg(y) AS my, count(*) AS n FROM pq)
SELECT CASE WHEN stddev_samp(x) * stddev_samp(y) <> 0
            THEN sum((x - mx) * (y - my)) / any_value(n) / (stddev_samp(x) * stddev_samp(y)) END
         AS correlation_coefficient,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) <> 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS pearson
FROM pq, m"""

MONTHLY_REVENUE_SQL = f"""
SELECT {money_sql()} AS total_revenue FROM sales_fact
WHERE order_year = (SELECT min(order_year) FROM sales_fact) AND order_month = 1 AND working_hours = 1"""

TYPES_WITH_INGREDIENT_SQL = """
SELECT count(DISTINCT type_id) AS type_count FROM sales_fact WHERE has_ingredient = 1"""

SHARE_CEILING_SQL = f""",
share AS ({INGREDIENT_SHARE_BY_MONTH_SQL})
SELECT max(pct_with) AS max_pct_with, count(pct_with) AS months, bool_and(pct_with <= 20) AS all_within
FROM share"""

PERIOD_COMPARISON_SQL = f""",
busy AS ({BUSIEST_TIMES_SQL})
SELECT time_period, sum(order_count) AS total_lines, count(DISTINCT order_hour) AS hours,
       CASE WHEN count(DISTINCT order_hour) > 0 THEN sum(order_count) / count(DISTINCT order_hour) END
         AS lines_per_hour
FROM busy GROUP BY time_period"""

PEAK_SEASON_SQL = f""", {_TOP_NAMES},
seasonal AS (
  SELECT name, season, sum(quantity) AS total_quantity FROM sales_fact
  WHERE name IN (SELECT name FROM top_names WHERE name IS NOT NULL) GROUP BY name, season)
SELECT name, season, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY total_quantity DESC NULLS LAST, season) AS r
  FROM seasonal) WHERE r = 1"""

INGREDIENT_FLAGS_SQL = """
SELECT type_id, name, CASE WHEN strip_accents(lower(ingredients)) LIKE '%olives%' THEN 1 ELSE 0 END
         AS has_ingredient
FROM kept_types"""
