"""Column expressions shared by the operators."""

from rxpulse.functions.exprs import (
    attach_row,
    clip_between,
    clip_low,
    dec_mean,
    dec_ratio,
    div_floor1,
    div_or_null,
    div_or_zero,
    first_by_order,
    iso_date,
    pct,
    plain_mean,
    round_half_even,
)

__all__ = [
    "attach_row",
    "clip_between",
    "clip_low",
    "dec_mean",
    "dec_ratio",
    "div_floor1",
    "div_or_null",
    "div_or_zero",
    "first_by_order",
    "iso_date",
    "pct",
    "plain_mean",
    "round_half_even",
]
