"""Reusable DataFrame operators."""

from salesmart.operators.broadcast import small_side
from salesmart.operators.dense_ids import dense_rank_ids
from salesmart.operators.keys import first_valid_row, flag_first_by_key
from salesmart.operators.positions import with_source_row

__all__ = ["dense_rank_ids", "first_valid_row", "flag_first_by_key", "small_side", "with_source_row"]
