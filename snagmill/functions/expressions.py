"""Expression helpers for rule matching, binning and ratios."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: str | Column) -> Column:
    """Convert a column name or SQL expression to a Column."""
    return F.expr(value) if isinstance(value, str) else value


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of SQL literals, for use with ``IN`` or ``array``."""
    return f"({', '.join(map(sql_text, values))})"


def first_match(rules: Mapping[str, str], otherwise: str | None = None) -> Column:
    """Return the name of the first rule whose SQL condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {sql_text(name)}" for name, condition in rules.items()
    )
    return F.expr(
        f"CASE {cases} ELSE {'NULL' if otherwise is None else sql_text(otherwise)} END"
    )


def all_matches(rules: Mapping[str, str]) -> Column:
    """Return an array of the names of all rules whose SQL condition is true."""
    cases = ", ".join(
        f"IF({condition}, {sql_text(name)}, NULL)" for name, condition in rules.items()
    )
    return F.expr(f"array_compact(array({cases}))")


def band_label(
    col_name: str, bands: Mapping[str, tuple[int, int]], otherwise: str | None = None
) -> Column:
    """Return the label of the band containing the column's value. Both bounds are inclusive."""
    rules = {
        label: f"{col_name} BETWEEN {low} AND {high}"
        for label, (low, high) in bands.items()
    }
    return first_match(rules, otherwise)


def position_in(col_name: str, values: Iterable[str]) -> Column:
    """Return the 1-based position of the column's value in ``values``, or 0 if it is not found."""
    return F.expr(f"array_position(array{sql_list(values)}, {col_name})")


def equal_width_bin(
    value: str | Column, low: float, high: float, num_bins: int
) -> Column:
    """Return the index of ``value`` among equal-width bins from ``low`` to ``high``. Upper edges are inclusive."""
    width = (high - low) / num_bins
    if width == 0:
        return F.lit(0)
    index = F.ceil((to_column(value) - low) / width) - 1
    return clamp(index, 0, num_bins - 1).cast("int")


def uniform(key: str, seed: int = 0) -> str:
    """Return SQL for a deterministic pseudorandom number in [0, 1), hashed from the key and seed."""
    return f"(shiftrightunsigned(xxhash64({seed}, {key}), 11) / {1 << 53})"


def clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    return F.coalesce(
        F.try_divide(to_column(numerator), to_column(denominator)), F.lit(0.0)
    )


def exact_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide integers as decimals with enough precision to round correctly. Division by zero returns null."""
    return F.try_divide(
        to_column(numerator).cast("decimal(20,0)"),
        to_column(denominator).cast("decimal(16,0)"),
    )
