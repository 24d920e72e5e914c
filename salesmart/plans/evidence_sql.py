"""Reference SQL (DuckDB) for season tests, revenue reconciliation and add-ons; each continues ``LOADED_TABLES_SQL``."""

from salesmart.plans.ingest_sql import JUDGED_LINES
from salesmart.plans.loads_sql import money_sql

SEASON_PREFERENCE_TEST_SQL = """,
f AS (SELECT name, season FROM sales_fact WHERE name IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT season, count(*) AS t FROM f GROUP BY season),
n AS (SELECT name, count(*) AS lines FROM f GROUP BY name),
g AS (SELECT count(*) AS g, count(DISTINCT season) AS k, count(DISTINCT name) AS names FROM f),
cells AS (SELECT n.name, lines, s.season, t, g, k, names,
                 (SELECT count(*) FROM f WHERE f.name = n.name AND f.season = s.season) AS c FROM n, s, g),
sides AS (SELECT *, lines * t / g AS e, c AS o FROM cells UNION ALL SELECT *, (g - lines) * t / g, t - c FROM cells),
tested AS (SELECT name, any_value(k) AS k, CASE WHEN any_value(k) > 1 AND any_value(names) > 1 THEN sum((o - e) * (o - e) / e) END AS chi_square
           FROM sides GROUP BY name)
SELECT name, lines, chi_square, coalesce(chi_square > CASE k WHEN 2 THEN 3.841 WHEN 3 THEN 5.991 ELSE 7.815 END, false) AS significant,
       (SELECT season FROM cells c WHERE c.name = n.name ORDER BY c.c / t DESC, season LIMIT 1) AS peak_season
FROM n JOIN tested USING (name)"""

REVENUE_RECONCILIATION_SQL = f""",
judged AS (
  SELECT l.quantity, p.price,
         CASE WHEN l.status <> 'kept' THEN 'set_aside' WHEN o.order_id IS NULL THEN 'no_order'
              WHEN p.product_id IS NULL THEN 'unknown_product' WHEN p.price IS NULL THEN 'no_price'
              WHEN l.quantity IS NULL THEN 'no_quantity' WHEN o.order_date IS NULL THEN 'no_date'
              WHEN coalesce(o.order_time BETWEEN '10:00:00' AND '23:00:00', false) THEN 'counted'
              ELSE 'outside_working_hours' END AS outcome
  FROM load_sales_lines l LEFT JOIN kept_orders o ON l.order_id = o.order_id LEFT JOIN kept_products p ON l.product_id = p.product_id)
SELECT outcome, count(j.outcome) AS lines, coalesce(sum(quantity), 0) AS quantity, {money_sql()} AS revenue
FROM (SELECT unnest(['set_aside', 'no_order', 'unknown_product', 'no_price', 'no_quantity', 'no_date',
                     'outside_working_hours', 'counted']) AS outcome) LEFT JOIN judged j USING (outcome)
GROUP BY outcome"""

ADDON_RECOMMENDATIONS_SQL = f""", {JUDGED_LINES},
past AS (SELECT DISTINCT order_id, type_id FROM sales_fact WHERE type_id IS NOT NULL),
held AS (SELECT type_id, count(*) AS n FROM past GROUP BY type_id),
rules AS (SELECT a.type_id AS b, c.type_id AS c, count(*) / any_value(n) AS confidence
          FROM past a JOIN past c ON a.order_id = c.order_id AND a.type_id <> c.type_id JOIN held ON held.type_id = a.type_id
          GROUP BY ALL),
added AS (SELECT r.order_id, m.type_id FROM r LEFT JOIN menu m ON r.product_id = m.product_id WHERE reason IS NULL),
live AS (SELECT DISTINCT order_id, type_id FROM (SELECT order_id, type_id FROM added UNION ALL SELECT order_id, type_id FROM sales_fact)
         WHERE type_id IS NOT NULL AND order_id IN (SELECT order_id FROM added)),
offers AS (SELECT order_id, c AS type_id, confidence, b, row_number() OVER (PARTITION BY order_id, c ORDER BY confidence DESC, b) AS k
           FROM live JOIN rules ON live.type_id = rules.b
           WHERE NOT EXISTS (SELECT 1 FROM live x WHERE x.order_id = live.order_id AND x.type_id = rules.c)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, type_id) AS rank FROM offers WHERE k = 1)
SELECT order_id, CAST(rank AS INTEGER) AS rank, type_id, confidence AS score, b AS because_of FROM ranked WHERE rank <= 3"""
