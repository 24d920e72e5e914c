"""Text matching and ingredient lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive comparison.
FOLDED = "UNICODE_CI_AI"


def contains_folded(text: Column, term: str) -> Column:
    """True when ``text`` contains ``term`` ignoring case and accents; NULL text is False."""
    return F.coalesce(F.contains(F.collate(text, FOLDED), F.lit(term)), F.lit(False))


def ingredient_list(ingredients: Column) -> Column:
    """Distinct ingredients of a comma-separated list.

    Pieces are trimmed of surrounding white space and lower-cased; empty pieces
    are dropped; accents are kept. NULL text gives NULL.
    """
    pieces = F.split(ingredients, ",")
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) > 0))
