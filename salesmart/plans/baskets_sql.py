"""Reference SQL (DuckDB) for pair affinity; continues ``LOADED_TABLES_SQL``."""

PRODUCT_PAIR_AFFINITY_SQL = """,
b AS (SELECT DISTINCT order_id, type_id FROM sales_fact WHERE type_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT type_id, count(*) AS o FROM b GROUP BY type_id),
p AS (SELECT x.type_id AS type_a, y.type_id AS type_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.type_id < y.type_id GROUP BY ALL)
SELECT type_a, type_b, orders_together, orders_together / n AS support, orders_together / sa.o AS confidence_a_b,
       orders_together / sb.o AS confidence_b_a, orders_together * n / (sa.o * sb.o) AS lift
FROM p JOIN s sa ON sa.type_id = p.type_a JOIN s sb ON sb.type_id = p.type_b, n"""
