"""Column expressions shared by the operators; all are Spark built-ins."""

from rxchain.functions.expressions import (
    clip01,
    flag,
    iso_date,
    join_codes,
    keyed_uniform,
    row_key,
    seasonality_factor,
)

__all__ = [
    "clip01",
    "flag",
    "iso_date",
    "join_codes",
    "keyed_uniform",
    "row_key",
    "seasonality_factor",
]
