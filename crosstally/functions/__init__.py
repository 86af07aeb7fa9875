"""Column-level functions: tolerances, percentages, text and JSON value rules, dates."""

from crosstally.functions.expressions import (
    allowed_mismatches,
    cents_to_amount,
    contains_test,
    coverage_pct,
    day_text,
    epoch_day,
    exact_iso_day,
    is_placeholder_id,
    is_real_transaction,
    json_truthy,
    match_pct,
    normalize_label,
    shortfall,
    strip_ws,
    symmetric_diff,
    symmetric_pass,
)

__all__ = [
    "allowed_mismatches",
    "cents_to_amount",
    "contains_test",
    "coverage_pct",
    "day_text",
    "epoch_day",
    "exact_iso_day",
    "is_placeholder_id",
    "is_real_transaction",
    "json_truthy",
    "match_pct",
    "normalize_label",
    "shortfall",
    "strip_ws",
    "symmetric_diff",
    "symmetric_pass",
]
