"""Substring flags over coded text such as present-weather and sky-cover reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Present-weather codes (flag name -> code), matched case-sensitively anywhere in the text.
WEATHER_CODES = {
    "rain": "RA",
    "snow": "SN",
    "thunder": "TS",
    "fog": "FG",
    "mist": "BR",
    "freezing": "FZ",
    "blowing": "BL",
    "smoke": "FU",
    "drizzle": "DZ",
}

# Sky-cover layer codes (flag name -> code).
SKY_CODES = {"overcast": "OVC", "broken": "BKN", "scattered": "SCT"}


def code_flag(text: Column | str, code: str) -> Column:
    """1 when ``text`` contains ``code`` (case-sensitive), else 0; NULL text gives 0."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.contains(code), F.lit(False)).cast("int")


def code_flags(df: DataFrame, text: str, codes: dict[str, str]) -> DataFrame:
    """Add one 0/1 column per ``{name: code}`` in a single projection."""
    return df.withColumns({name: code_flag(text, code) for name, code in codes.items()})


def any_flag(*flags: Column | str) -> Column:
    """1 when any of the 0/1 flags is 1, else 0."""
    cols = [F.col(f) if isinstance(f, str) else f for f in flags]
    cond = cols[0] == 1
    for c in cols[1:]:
        cond = cond | (c == 1)
    return F.when(cond, 1).otherwise(0)
