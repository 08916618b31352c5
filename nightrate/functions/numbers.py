"""Rounding and log-spacing expressions for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, lit, log10, rint, signum, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def round_scaled(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even and scale back, all in double precision."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_nearest(value: Column, decimals: int) -> Column:
    """Round based on the double's exact binary value, matching Python's ``round``.

    For example, 2.675 is stored slightly low and rounds to 2.67; ``bround`` treats it as a tie.
    """
    if decimals == 0:
        return rint(value)
    scale = lit(10.0**decimals)
    return _round_exact_product(value, scale) / scale


def round_significant(value: Column, digits: int) -> Column:
    """Round to significant digits, so that tiny values never become 0."""
    shift = digits - 1 - floor(log10(F.abs(value)))
    scale = format_string("1e%d", F.abs(shift)).cast("double")
    significand = when(shift < 0, rint(value / scale)).otherwise(
        _round_exact_product(value, scale)
    )
    # Powers of ten above 1e22 are not exactly representable, but ties cannot occur in that range.
    formatted = when(F.abs(shift) <= 22, format_string("%.0fe%d", significand, -shift))
    return formatted.otherwise(format_string(f"%.{digits - 1}e", value)).try_cast(
        "double"
    )


def log_spaced(low: Column, high: Column, step: Column, n_steps: int) -> Column:
    """Return point ``step`` (1-based) of ``n_steps`` log-spaced points from ``low`` to ``high``."""
    return low * F.pow(high / low, (step - 1) / (n_steps - 1))


def _round_exact_product(value: Column, scale: Column) -> Column:
    """Round ``value * scale``, using Dekker's exact product error to resolve false ties."""
    product = value * scale
    (a_hi, a_lo), (b_hi, b_lo) = _split_double(value), _split_double(scale)
    error = a_hi * b_hi - product + a_hi * b_lo + a_lo * b_hi + a_lo * b_lo
    correction = when(
        F.abs(product - rint(product)) == 0.5, signum(error) / 4
    ).otherwise(0.0)
    return rint(product + correction)


def _split_double(value: Column) -> tuple[Column, Column]:
    scaled = value * float(2**27 + 1)
    high_part = scaled - (scaled - value)
    return high_part, value - high_part
