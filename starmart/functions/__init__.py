"""Column expressions shared by every job."""

from starmart.functions.text import WHITESPACE, strip_ws, has_padding
from starmart.functions.money import cents_round, to_money, money_sum, safe_ratio, null_as_zero_diff
from starmart.functions.calendar import parse_mdy, date_key, calendar_columns

__all__ = [
    "WHITESPACE", "strip_ws", "has_padding",
    "cents_round", "to_money", "money_sum", "safe_ratio", "null_as_zero_diff",
    "parse_mdy", "date_key", "calendar_columns",
]
