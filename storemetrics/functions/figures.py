"""Column expressions for monetary amounts, ratios and number formatting in reports and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

# Allowed range for catalogue prices.
MIN_PRICE = 1_000
MAX_PRICE = 150_000


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Decimal division would lose precision."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `(numerator / denominator) * 100`, or 0 if `denominator` is 0."""
    return zero_if_null(ratio(numerator, denominator) * 100)


def clamp_price(
    price: Column, min_price: int = MIN_PRICE, max_price: int = MAX_PRICE
) -> Column:
    """Round `price` half-even to whole cents and clamp it to the catalogue's range. Nulls are preserved."""
    clamped = (
        F.when(price < min_price, min_price)
        .when(price > max_price, max_price)
        .otherwise(F.bround(price, 2))
    )
    return clamped.cast("decimal(10,2)")


def format_fixed_point(value: Column, scale: Column | int) -> Column:
    """Format a double's exact value to `scale` decimals (0 to 4), rounding half-even, without thousands separators."""
    scale = F.lit(scale)
    # `format_number` prints at most 17 digits of a double, so pass it only the remainder modulo 2.
    # Subtracting an even integer is exact and does not affect half-even rounding.
    rem = value % 2
    even_part = F.coalesce(
        (value - rem).try_cast("bigint").cast("decimal(33)"),
        (value - rem).cast("decimal(33)"),
    )
    # `format_number` also treats these two doubles as ties, although both are just above the midpoint.
    rem = F.when(F.abs(rem).isin(0.0005, 0.00005), rem * 1.01).otherwise(rem)
    rounded = even_part + F.call_function("format_number", rem, scale).cast(
        "decimal(5,4)"
    )
    return F.translate(F.call_function("format_number", rounded, scale), ",", "")


def format_money(amount: Column | str) -> Column:
    """Format an amount for reports, e.g. ``1,234.50``."""
    return F.format_number(amount, 2)


def trend_label(change_pct: Column) -> Column:
    """Format a percent change as a direction arrow and an absolute value, e.g. ``↑ 33.3%``."""
    arrow = F.when(change_pct > 0, "↑ ").when(change_pct < 0, "↓ ").otherwise("→ ")
    return F.concat(arrow, format_fixed_point(F.abs(change_pct), 1), F.lit("%"))
