"""Reference SQL (DuckDB) for the sales reports; each continues ``LOADED_TABLES_SQL``."""

from salesmart.plans.loads_sql import money_sql, pct_sql

_DOW = "CAST(dayofweek(order_date) + 1 AS INTEGER)"
_HOUR = "CAST(substr(order_time, 1, 2) AS INTEGER)"
_REV = "CAST(price AS DECIMAL(12,2)) * quantity"

MONTHLY_REVENUE_SERIES_SQL = f"""
SELECT order_year, order_month, {money_sql()} AS revenue_all,
       CAST(sum(CASE WHEN working_hours = 1 THEN {_REV} END) AS DOUBLE) AS revenue_working_hours,
       sum(quantity) AS quantity, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM sales_fact GROUP BY order_year, order_month"""

DAILY_SALES_SUMMARY_SQL = f"""
SELECT order_date, {_DOW} AS day_of_week, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(quantity) AS quantity, {money_sql()} AS revenue
FROM sales_fact GROUP BY order_date"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT order_year, order_month, category, sum(quantity) AS quantity, {money_sql()} AS revenue
FROM sales_fact GROUP BY order_year, order_month, category"""

SIZE_MIX_BY_TYPE_SQL = f"""
SELECT type_id, size, quantity, {pct_sql("quantity", "sum(quantity) OVER (PARTITION BY type_id)")} AS pct_of_type
FROM (SELECT type_id, size, sum(quantity) AS quantity FROM sales_fact GROUP BY type_id, size)"""

CATEGORY_SHARE_BY_SEASON_SQL = f"""
SELECT season, category, quantity,
       {pct_sql("quantity", "sum(quantity) OVER (PARTITION BY season)")} AS pct_of_season
FROM (SELECT season, category, sum(quantity) AS quantity FROM sales_fact GROUP BY season, category)"""

SEASONAL_INDEX_BY_TYPE_SQL = f"""
SELECT type_id, season, quantity,
       {pct_sql("quantity", "sum(quantity) OVER (PARTITION BY type_id)", factor=4)} AS season_index
FROM (SELECT type_id, season, sum(quantity) AS quantity FROM sales_fact
      WHERE type_id IS NOT NULL GROUP BY type_id, season)"""

REVENUE_BY_TIME_PERIOD_SQL = f"""
SELECT time_period, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
       {money_sql()} AS revenue
FROM (SELECT *, CASE WHEN {_HOUR} BETWEEN 12 AND 14 THEN 'Lunch' WHEN {_HOUR} BETWEEN 18 AND 20 THEN 'Dinner'
                     ELSE 'Other' END AS time_period FROM sales_fact)
GROUP BY time_period"""

WEEKDAY_HOUR_REVENUE_SQL = f"""
SELECT {_DOW} AS day_of_week, {_HOUR} AS order_hour, sum(quantity) AS quantity, {money_sql()} AS revenue
FROM sales_fact GROUP BY ALL"""

_DAILY = f"""daily AS (
  SELECT order_date, coalesce(sum({_REV}), 0) AS rev FROM sales_fact
  WHERE order_date IS NOT NULL GROUP BY order_date)"""

ROLLING_7DAY_REVENUE_SQL = f""", {_DAILY}
SELECT a.order_date, CAST(a.rev AS DOUBLE) AS revenue, CAST(sum(b.rev) AS DOUBLE) AS revenue_7d
FROM daily a JOIN daily b ON b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY a.order_date, a.rev"""

CUMULATIVE_REVENUE_BY_YEAR_SQL = f""", {_DAILY}
SELECT order_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS DOUBLE) AS revenue_ytd
FROM daily"""

MONTH_OVER_MONTH_TYPE_GROWTH_SQL = f""",
monthly AS (
  SELECT type_id, order_year, order_month, sum(quantity) AS quantity, order_year * 12 + order_month - 1 AS m
  FROM sales_fact WHERE type_id IS NOT NULL AND order_date IS NOT NULL GROUP BY type_id, order_year, order_month)
SELECT a.type_id, a.order_year, a.order_month, a.quantity, b.quantity AS prev_quantity,
       {pct_sql("a.quantity - b.quantity", "b.quantity")} AS change_pct
FROM monthly a LEFT JOIN monthly b ON a.type_id = b.type_id AND b.m = a.m - 1"""

WEEKLY_TYPE_QUANTITY_SQL = """
SELECT type_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(quantity) AS quantity,
       count(*) AS lines
FROM sales_fact WHERE order_date IS NOT NULL GROUP BY ALL"""

_BASKETS = f"""baskets AS (
  SELECT order_id, any_value(order_date) AS order_date, any_value(order_time) AS order_time, count(*) AS lines,
         sum(quantity) AS quantity, count(DISTINCT product_id) AS distinct_products,
         {money_sql()} AS order_value
  FROM sales_fact GROUP BY order_id)"""

ORDER_BASKET_STATS_SQL = f""", {_BASKETS}
SELECT * FROM baskets"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f""", {_BASKETS}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS orders, avg(order_value) AS avg_order_value, avg(lines) AS avg_lines,
       avg(quantity) AS avg_quantity
FROM baskets GROUP BY ALL"""

ORDER_SIZE_DISTRIBUTION_SQL = f""", {_BASKETS}
SELECT lines, count(*) AS orders, {pct_sql("count(*)", "(SELECT count(*) FROM baskets)")} AS pct_orders,
       sum(quantity) AS units
FROM baskets GROUP BY lines"""

TOP_PRODUCTS_BY_MONTH_SQL = """
SELECT order_year, order_month, CAST(r AS INTEGER) AS product_rank, product_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_year, order_month
                               ORDER BY quantity DESC NULLS LAST, product_id) AS r
  FROM (SELECT order_year, order_month, product_id, sum(quantity) AS quantity FROM sales_fact
        WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL))
WHERE r <= 5"""

TYPE_RANK_BY_SEASON_SQL = """
SELECT season, type_id, quantity,
       CAST(rank() OVER (PARTITION BY season ORDER BY quantity DESC NULLS LAST) AS INTEGER) AS season_rank
FROM (SELECT season, type_id, sum(quantity) AS quantity FROM sales_fact WHERE type_id IS NOT NULL GROUP BY ALL)"""

MENU_COVERAGE_SQL = """
SELECT p.product_id, p.type_id, coalesce(s.lines, 0) AS lines, coalesce(s.quantity, 0) AS quantity,
       s.first_sale, s.last_sale
FROM kept_products p LEFT JOIN (
  SELECT product_id, count(*) AS lines, sum(quantity) AS quantity, min(order_date) AS first_sale,
         max(order_date) AS last_sale
  FROM sales_fact GROUP BY product_id) s ON p.product_id = s.product_id"""

_INGREDIENT_ROWS = """ingredient_rows AS (
  SELECT DISTINCT line_id, type_id, order_year, order_month, quantity, ingredient FROM (
    SELECT line_id, type_id, order_year, order_month, quantity,
           lower(regexp_replace(unnest(string_split(ingredients, ',')), '^\\s+|\\s+$', '', 'g')) AS ingredient
    FROM sales_fact WHERE ingredients IS NOT NULL)
  WHERE length(ingredient) > 0)"""

INGREDIENT_DEMAND_SQL = f""", {_INGREDIENT_ROWS}
SELECT ingredient, count(DISTINCT type_id) AS types, count(*) AS lines, sum(quantity) AS quantity
FROM ingredient_rows GROUP BY ingredient"""

INGREDIENT_DEMAND_BY_MONTH_SQL = f""", {_INGREDIENT_ROWS}
SELECT order_year, order_month, ingredient, count(*) AS lines, sum(quantity) AS quantity
FROM ingredient_rows GROUP BY ALL"""

PEAK_HOUR_PER_WEEKDAY_SQL = f""",
busy AS (SELECT {_DOW} AS day_of_week, {_HOUR} AS order_hour, count(*) AS order_count
         FROM sales_fact GROUP BY ALL)
SELECT day_of_week, order_hour AS peak_hour, order_count AS lines, {pct_sql("order_count", "day_total")} AS share_pct
FROM (SELECT *, row_number() OVER (PARTITION BY day_of_week ORDER BY order_count DESC, order_hour) AS r,
             sum(order_count) OVER (PARTITION BY day_of_week) AS day_total
      FROM busy WHERE day_of_week IS NOT NULL AND order_hour IS NOT NULL)
WHERE r = 1"""

PRICE_QUANTITY_FIT_SQL = """,
pq AS (SELECT avg(price) AS x, CAST(sum(quantity) AS DOUBLE) AS y FROM sales_fact GROUP BY name)
SELECT regr_count(y, x) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
            THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r_squared
FROM pq"""
