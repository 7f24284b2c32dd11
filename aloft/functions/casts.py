"""Lenient text-to-number conversion for raw measures delivered as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Double from text that reads as a decimal number; anything else (``''``, ``*``, ``M``,
    ``T``, ``VRB``, ``0.02s``) is NULL. Never raises, with or without ANSI mode."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Integer through the decimal value, truncated toward zero: ``'12.5'`` gives 12."""
    return lenient_double(c).try_cast("int")


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns in place: ``{"col": "double" | "int"}``."""
    conv = {"double": lenient_double, "int": lenient_int}
    return df.withColumns({name: conv[kind](name) for name, kind in types.items()})
