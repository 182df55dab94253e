"""Column expressions: strict date parsing, clipping, three division rules,
rounding and keep-first-per-key.

Clipping keeps NULL (``greatest(NULL, 0)`` would give 0), so clips are written
with ``when``.  Divisions come in the three flavours the KPIs need: NULL on a
zero divisor, divisor floored at one, and zero on a zero or missing divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: ColumnOrName) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and names a real day, else NULL."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def clip_low(c: ColumnOrName, lo, dtype: str | None = None) -> Column:
    """Values below ``lo`` become ``lo``; NULL stays NULL; cast to ``dtype`` if given."""
    c = _c(c)
    out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)
    return out.cast(dtype) if dtype else out


def clip_between(c: ColumnOrName, lo, hi, dtype: str | None = None) -> Column:
    """Values clipped into [lo, hi]; NULL stays NULL; cast to ``dtype`` if given."""
    c = _c(c)
    out = F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    return out.cast(dtype) if dtype else out


def div_or_null(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as double, NULL when b is 0 or either side is NULL."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def div_or_zero(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as double, 0 when the divisor is 0 or NULL (dashboard convention)."""
    return F.coalesce(div_or_null(a, b), F.lit(0.0))


def div_floor1(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / max(b, 1) as double; NULL if either side is NULL."""
    b = _c(b).cast("double")
    return _c(a).cast("double") / F.when(b < 1, F.lit(1.0)).otherwise(b)


def pct(a: ColumnOrName, b: ColumnOrName, places: int = 2) -> Column:
    """100 × a / b rounded half away from zero; NULL on a zero divisor."""
    return dec_ratio(a, b, places, 100)


def dec_ratio(a: ColumnOrName, b: ColumnOrName, places: int, scale: int = 1) -> Column:
    """scale × a / b rounded once, half away from zero, as double.

    NULL when b is 0 or either side is NULL.  The quotient is found in whole units
    of the last place, so no earlier rounding of the division can tip it over.
    """
    num, den = _c(a).cast("decimal(30,4)"), _c(b).cast("decimal(30,4)")
    doubled = F.abs(num) * F.lit(2 * scale * 10**places).cast("decimal(7,0)")
    units = F.call_function("div", doubled + F.abs(den), F.abs(den) * F.lit(2).cast("decimal(1,0)"))
    signed = F.when((num < 0) == (den < 0), units).otherwise(-units)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**places)))


def dec_mean(c: ColumnOrName, places: int) -> Column:
    """Mean of the non-NULL values, rounded once, half away from zero, as double."""
    return dec_ratio(F.sum(_c(c)), F.count(_c(c)), places)


def plain_mean(c: ColumnOrName) -> Column:
    """Unrounded mean of the non-NULL values as double, from their exact decimal sum."""
    return F.try_divide(F.sum(_c(c)).cast("double"), F.count(_c(c)))


def round_half_even(c: ColumnOrName, places: int) -> Column:
    """Round a double half to even on its decimal digits, like NumPy's ``round``."""
    scale = 10.0**places
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def first_by_order(df: DataFrame, key: str | list[str], order: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order`` per key, columns unchanged.

    Written as ``row_number() = 1`` over a key-partitioned window.  Catalyst
    turns this into a window group limit that also runs before the shuffle,
    so each task forwards only its first row per key (a key holding a large
    share of the rows is reduced map-side), and columns a consumer never uses
    are pruned from the scan.  Rows tied on ``order`` are copies, so any of
    them is the first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_first_rn", F.row_number().over(w)).where(F.col("_first_rn") == 1).drop("_first_rn")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (totals, bounds, statistics) to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so each task
    reads it once; its size is one row by construction, whatever the data size.
    """
    key = "_attach_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
