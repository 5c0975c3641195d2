"""Numeric parsing and monetary arithmetic that is exact to six decimal places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from marginbook.schemas import AMOUNT_TYPE, MONEY_TYPE

_DIGITS = r"^\d{1,18}\z"
_DECIMAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
# Longer exponents are too expensive to cast. Such values either underflow to zero or overflow.
_NEGATIVE_EXPONENT = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)[eE]-\d++\s*+\z"
_ZERO = r"^\s*+[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++\s*+\z"
_MILLION = 1_000_000


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))


def whole_number(text: Column) -> Column:
    """Parse text like ``'123'``, ``' 007 '``, ``'123.0'`` or ``'1e3'`` as a bigint, else null.

    A value is accepted if casting it to an integer preserves all of its significant digits. Plain
    digit strings, by far the most common case, take a fast path that skips this check.
    """
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    is_lossless = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return (
        when(text.rlike(_DIGITS), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_DECIMAL), when(is_lossless, rounded))
    )


def decimal_number(text: Column, kind: str = MONEY_TYPE) -> Column:
    """Parse a decimal of type ``kind``, rounding half away from zero; null if invalid or too large."""
    zero_fallback = when(text.rlike(f"{_NEGATIVE_EXPONENT}|{_ZERO}"), lit(0).cast(kind))
    return coalesce(when(text.rlike(_DECIMAL), text.try_cast(kind)), zero_fallback)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Apply :func:`sum_or_zero` to the rows that match the condition."""
    return sum_or_zero(when(condition, col(value) if isinstance(value, str) else value))


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column as in :func:`sum_or_zero`, aliased to its original name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def divide_money(amount: Column, divisor: Column) -> Column:
    """Divide an amount, rounding once, half away from zero, to scale 6; null if the divisor is 0.

    At maximum precision, Spark gives the quotient a scale of exactly 6. A lower-precision operand
    would produce a larger scale and cause double rounding in the final cast.
    """
    return try_divide(amount.cast(AMOUNT_TYPE), divisor).cast(AMOUNT_TYPE)


def pro_rata(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``amount * weight / total_weight``, rounded as in :func:`divide_money`.

    Both weights are scaled by one million, so the product needs at most six decimal places.
    """
    return divide_money(amount * (weight * _MILLION), total_weight * _MILLION)


def sum_pro_rata(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Sum ``amount * weight / total_weight`` over a group, rounding to scale 6 only at the end.

    No decimal type has enough precision for both large products and a high scale. Each share is
    therefore rounded to scale 6, the remainders are summed at scale 24, and the two sums are added.
    """
    rounded_share = pro_rata(amount, weight, total_weight)
    scaled_total = total_weight * _MILLION
    remainder = safe_ratio(
        amount * (weight * _MILLION) - rounded_share * scaled_total, scaled_total
    )
    remainder_sum = F.sum(remainder.cast("decimal(24,24)")).cast("decimal(28,18)")
    return (F.sum(rounded_share).cast("decimal(25,6)") + remainder_sum).cast(
        AMOUNT_TYPE
    )


def safe_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null unless the divisor is positive."""
    numerator_col, divisor_col = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, divisor)
    )
    return when(
        divisor_col > 0, numerator_col.cast("double") / divisor_col.cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Jobs call this last, after all arithmetic."""
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS double) AS {name}"
                if data_type.startswith("decimal")
                else name
            )
            for name, data_type in df.dtypes
        )
    )
