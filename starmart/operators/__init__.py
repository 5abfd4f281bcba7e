"""Generic DataFrame operators used by the sales jobs."""

from starmart.operators.dedup import (first_of_equal_rows, first_row_per_key, gather_equal_rows, gather_first_of_equal_rows,
                                      mark_first_of_equal_rows, row_digest)
from starmart.operators.keys import sequential_key, number_in_buckets, dense_rank_desc
from starmart.operators.rules import first_failure
from starmart.operators.joins import null_safe_equal, with_single_row

__all__ = [
    "first_of_equal_rows", "gather_equal_rows", "gather_first_of_equal_rows", "mark_first_of_equal_rows", "first_row_per_key",
    "row_digest",
    "null_safe_equal", "sequential_key", "number_in_buckets", "dense_rank_desc", "first_failure",
    "with_single_row",
]
