"""The sales fact table: one row per order line that has an order header.

Lines are joined to their order (inner join, so lines without a header and
orders without lines drop out) and to the menu (left joins, so an unknown
product keeps its line with NULL attributes). The menu is small and does not
grow with sales, so it is joined as one broadcast dimension after the season,
hours and ingredient columns have been derived on the smaller side of each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import season
from salesmart.functions.text import contains_folded
from salesmart.functions.times import CLOSE_TIME, OPEN_TIME, working_hours
from salesmart.operators.broadcast import small_side
from salesmart.schemas import FACT_COLUMNS
from salesmart.sources.warehouse import gathered

INGREDIENT_TERM = "olives"
MONTH = ["order_year", "order_month"]
MENU_COLUMNS = ["type_id", "size", "price", "name", "category", "ingredients", "has_ingredient"]
# Menu rows carry ingredient lists of up to a few KB, so the broadcast bound is
# lower than for key-only tables.
MENU_BROADCAST_ROWS = 50_000


def ingredient_flag_rows(types: DataFrame, term: str = INGREDIENT_TERM) -> DataFrame:
    """Each type with ``has_ingredient``: 1 when its list contains ``term``,
    ignoring case and accents ('Olive Oil' does not contain 'olives')."""
    flag = F.when(contains_folded(F.col("ingredients"), term), 1).otherwise(0)
    return types.select("type_id", "name", flag.alias("has_ingredient"))


def menu_dimension(products: DataFrame, types: DataFrame, term: str = INGREDIENT_TERM) -> DataFrame:
    """Products with their type's attributes and the ingredient flag."""
    flagged = types.withColumn("has_ingredient",
                               F.when(contains_folded(F.col("ingredients"), term), 1).otherwise(0))
    return products.join(flagged, "type_id", "left").select(
        "product_id", "type_id", "size", "price", "name", "category", "ingredients", "has_ingredient")


def order_dimension(orders: DataFrame, open_time: str = OPEN_TIME,
                    close_time: str = CLOSE_TIME) -> DataFrame:
    """Kept order headers with season, working-hours flag, year and month."""
    return orders.select(
        "order_id", "order_date", "order_time",
        season(F.col("order_date")).alias("season"),
        working_hours(F.col("order_time"), open_time, close_time).alias("working_hours"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    )


def with_menu(lines: DataFrame, products: DataFrame, types: DataFrame, term: str = INGREDIENT_TERM,
              menu_rows: int | None = None, by_month: bool = False) -> DataFrame:
    """Fact rows from headed lines; with ``by_month`` the rows of a month come together, as the stored table needs them."""
    dimension = menu_dimension(products, types, term)
    menu = small_side(dimension, MENU_BROADCAST_ROWS, known_rows=menu_rows)
    # The menu's texts are several times as long as a line, so lines move before they get them.
    # A menu too large for a broadcast moves all rows anyway, and months come together after it.
    early = by_month and menu is not dimension
    if early:
        # The optimizer drops a sort below a join and would sort the rows with their texts instead, which takes several
        # times the memory. It keeps the sort below a condition on the task, true for all rows.
        lines = gathered(lines, MONTH).where(F.spark_partition_id() >= 0)
    fact = lines.join(menu, "product_id", "left")
    fact = fact.withColumn("has_ingredient", F.coalesce(F.col("has_ingredient"), F.lit(0))).select(*FACT_COLUMNS)
    return gathered(fact, MONTH) if by_month and not early else fact


def build_fact(orders: DataFrame, lines: DataFrame, products: DataFrame, types: DataFrame,
               term: str = INGREDIENT_TERM, open_time: str = OPEN_TIME,
               close_time: str = CLOSE_TIME, menu_rows: int | None = None, by_month: bool = False) -> DataFrame:
    """Denormalize kept lines, orders, products and types into the fact rows."""
    # Orders grow with sales: join them by sort-merge on the order id, which
    # spreads the work over the shuffle partitions and spills instead of
    # holding a growing table in every task (skewed ids are split by AQE).
    headers = order_dimension(orders, open_time, close_time).hint("merge")
    return with_menu(lines.join(headers, "order_id", "inner"), products, types, term, menu_rows, by_month)
