"""Mistyped product ids: which listed product was meant.

Ids are compared without regard to case and white space, and only with products of the same size. Two texts at most two
edits apart become equal when up to two characters are deleted from each, so candidates are found by an equality join
on such shortened texts instead of a comparison with every product; the exact distance is computed for these alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.schemas import PRODUCT_WIDTHS

MAX_EDITS = 2
# White space in typed ids: blank, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = r"[ \t\n\x0B\f\r]+"


def comparable_id(product_id: Column) -> Column:
    """Lower case, no white space at the ends, and '_' for each run of it inside."""
    stripped = F.regexp_replace(F.lower(product_id), f"^{_SPACE}|{_SPACE}$", "")
    return F.regexp_replace(stripped, _SPACE, "_")


def _shortened(text: Column) -> Column:
    """The text and all texts that deleting one or two of its characters gives."""
    without_one = lambda t: F.transform(F.sequence(F.lit(0), F.length(t)), lambda n: F.concat(
        F.substring(t, F.lit(1), n), F.substring(t, n + 2, F.length(t))))
    # Deleting behind the last character leaves the text whole.
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(without_one(text)), without_one)))


def _in_parts(ids: DataFrame) -> DataFrame:
    """Ids with their `ending` (what follows the last '_') and the `stem` before it."""
    text = comparable_id(F.col("product_id"))
    ending = F.substring_index(text, "_", -1)
    return ids.select("product_id", ending.alias("ending"), F.substring(text, F.lit(1), F.length(text) - F.length(ending)).alias("stem"))


def suggest_products(ids: DataFrame, products: DataFrame) -> DataFrame:
    """`product_id`, `suggested_product_id` and `distance` for each distinct `product_id` with a nearest product.

    A suggestion is at most two edits away and has no rival at the same distance.
    """
    # Endings are equal, so stems are as far apart as whole ids. Listed ids have a width, which bounds what can match.
    longest = PRODUCT_WIDTHS["product_id"] + MAX_EDITS
    typed = _in_parts(ids.select("product_id").distinct()).where(F.length("stem") <= longest)
    listed = _in_parts(products.select("product_id").distinct()).select(
        F.col("product_id").alias("candidate"), "ending", F.col("stem").alias("candidate_stem"))
    index = listed.withColumn("shortened", F.explode(_shortened(F.col("candidate_stem"))))
    pairs = (typed.withColumn("shortened", F.explode(_shortened(F.col("stem")))).join(small_side(index), ["ending", "shortened"])
             .select("product_id", "candidate", F.levenshtein("stem", "candidate_stem").alias("distance"))
             .where(F.col("distance") <= MAX_EDITS).distinct())
    nearest = pairs.groupBy("product_id", "distance").agg(F.count(F.lit(1)).alias("rivals"), F.min("candidate").alias("candidate"))
    best = nearest.groupBy("product_id").agg(F.min(F.struct("distance", "rivals", "candidate")).alias("best"))
    return best.where("best.rivals = 1").select(
        "product_id", F.col("best.candidate").alias("suggested_product_id"), F.col("best.distance").alias("distance"))


def product_id_corrections(tables: dict[str, DataFrame], products: DataFrame) -> DataFrame:
    """Every text used as a product id that names no kept product, its suggestion, and its rows as ``in_<table>``."""
    columns = {name: f"in_{name}" for name in tables}
    counted = [rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "product_id", *(F.when(F.lit(other == name), F.col("rows")).otherwise(0).alias(column) for other, column in columns.items()))
        for name, rows in tables.items()]
    used = reduce(DataFrame.unionByName, counted).groupBy("product_id").agg(*(F.sum(c).alias(c) for c in columns.values()))
    known = small_side(products.select("product_id").distinct())
    unknown = used.where(F.regexp_replace("product_id", _SPACE, "") != "").join(known, "product_id", "left_anti")
    return unknown.join(suggest_products(unknown, products), "product_id", "left").select(
        "product_id", "suggested_product_id", "distance", *columns.values())
