"""Scalar column helpers.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TWO_POW_32 = 4294967296.0


def iso_date(col: Column | str) -> Column:
    """Text written exactly ``YYYY-MM-DD`` that names a real day, as a date; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def join_codes(pairs: Sequence[tuple[Column, str]], sep: str = "|") -> Column:
    """Pipe-join the codes whose condition holds, in the given order; '' when none."""
    return F.concat_ws(sep, *[F.when(cond, F.lit(code)) for cond, code in pairs])


def row_key(*cols: str) -> Column:
    """A text key from several columns; a null part becomes the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def keyed_uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform draw in [0, 1) fixed by (seed, tag, key).

    The first 8 hex digits of MD5("seed|tag|key") read as an unsigned 32-bit
    integer and divided by 2^32. The value depends only on the row's key, so it
    is the same after repartitioning or a task retry.
    """
    text = F.concat(F.lit(f"{seed}|{tag}|"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def clip01(col: Column) -> Column:
    """Clip to [0, 1]; null stays null."""
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(1.0))


def seasonality_factor(day_of_year: Column) -> Column:
    """Seasonal demand factor of a day of the year (1 for January 1).

    (1 + 0.20 sin(2 pi doy / 365)) * (1 + 0.08 sin(2 pi (doy mod 7) / 7)); the
    weekly term uses the day of the year, not the weekday.
    """
    doy = day_of_year.cast("double")
    yearly = F.lit(1.0) + F.lit(0.20) * F.sin(F.lit(2.0 * math.pi) * doy / F.lit(365.0))
    weekly = F.lit(1.0) + F.lit(0.08) * F.sin(
        F.lit(2.0 * math.pi) * F.pmod(day_of_year, F.lit(7)).cast("double") / F.lit(7.0)
    )
    return yearly * weekly


def columns_present(df_columns: Iterable[str], *names: str) -> bool:
    cols = set(df_columns)
    return all(n in cols for n in names)
