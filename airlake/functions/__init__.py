"""Column expressions: parsing, NaN handling, labels and exact rounding."""

from airlake.functions.columns import (
    MONTH_LABELS, NULL_TOKENS, REASON_LABELS, clip_lower, clock_value, decode_reason,
    exact_decimal, exact_round_ratio, month_label, month_start, nan_to_null,
    null_token_to_null, parse_double, parse_whole_int, route_label, safe_ratio, trim_field,
)

__all__ = [
    "MONTH_LABELS", "NULL_TOKENS", "REASON_LABELS", "clip_lower", "clock_value",
    "decode_reason", "exact_decimal", "exact_round_ratio", "month_label", "month_start",
    "nan_to_null", "null_token_to_null", "parse_double", "parse_whole_int", "route_label",
    "safe_ratio", "trim_field",
]
