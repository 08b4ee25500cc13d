"""Scalar column functions: parsing, day arithmetic, rounding and scores."""

from basketlens.functions.columns import (
    MONEY,
    MONEY_SUM,
    customer_id_from_float,
    customer_id_from_text,
    days_after,
    days_before,
    elapsed_days,
    is_weekend,
    ntz_literal,
    parse_invoice_ts,
    quintile_score,
    round_half_even,
    safe_divide,
    seeded_order_key,
    whole_number,
)

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "customer_id_from_float",
    "customer_id_from_text",
    "days_after",
    "days_before",
    "elapsed_days",
    "is_weekend",
    "ntz_literal",
    "parse_invoice_ts",
    "quintile_score",
    "round_half_even",
    "safe_divide",
    "seeded_order_key",
    "whole_number",
]
