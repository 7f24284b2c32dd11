"""Validation of raw inputs before cleaning: schema checks, rule counts, quarantine tables.

The schema check runs on the file footers only, so a wrong input fails before any row is
read. The rule counts are one aggregate; rows breaking a rule are written, with the names of
the rules they break, to a quarantine stage table for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from aloft.functions.casts import lenient_double, lenient_int
from aloft.plans import flightdata as fd
from aloft.sources.tables import stage_path

_T = {"int": IntegerType(), "long": LongType(), "double": DoubleType(), "string": StringType()}

# The raw flight table as delivered: column names and types in order.
FLIGHT_SCHEMA = StructType([StructField(n, _T[t]) for n, t in [
    ("YEAR", "int"), ("QUARTER", "int"), ("MONTH", "int"), ("DAY_OF_MONTH", "int"), ("DAY_OF_WEEK", "int"),
    ("FL_DATE", "string"), ("OP_UNIQUE_CARRIER", "string"), ("OP_CARRIER_AIRLINE_ID", "int"),
    ("OP_CARRIER", "string"), ("TAIL_NUM", "string"), ("OP_CARRIER_FL_NUM", "int"), ("ORIGIN_AIRPORT_ID", "long"),
    ("ORIGIN", "string"), ("ORIGIN_CITY_NAME", "string"), ("DEST_AIRPORT_ID", "long"), ("DEST", "string"),
    ("DEST_CITY_NAME", "string"), ("DEP_TIME_BLK", "string"), ("ARR_TIME_BLK", "string"), ("CRS_DEP_TIME", "int"),
    ("DEP_TIME", "double"), ("DEP_DELAY", "double"), ("DEP_DEL15", "double"), ("CRS_ARR_TIME", "int"),
    ("ARR_TIME", "double"), ("ARR_DELAY", "double"), ("CANCELLED", "double"), ("CANCELLATION_CODE", "string"),
    ("DIVERTED", "double"), ("CRS_ELAPSED_TIME", "double"), ("ACTUAL_ELAPSED_TIME", "double"), ("TAXI_OUT", "double"),
    ("WHEELS_OFF", "double"), ("AIR_TIME", "double"), ("WHEELS_ON", "double"), ("TAXI_IN", "double"),
    ("CARRIER_DELAY", "double"), ("WEATHER_DELAY", "double"), ("NAS_DELAY", "double"), ("SECURITY_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"), ("DISTANCE", "double"), ("DISTANCE_GROUP", "int"),
]])

# The raw weather table: every column is text as delivered.
WEATHER_SCHEMA = StructType([StructField(n, StringType()) for n in [
    "STATION", "DATE", "REPORT_TYPE", "SOURCE", "NAME", "ELEVATION", "HourlyAltimeterSetting",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyPresentWeatherType",
    "HourlyPressureChange", "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility", "HourlyWetBulbTemperature",
    "HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed",
]])


class SchemaMismatch(ValueError):
    """An input lacks a required column or carries it with another type."""


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Raise before any row is read when a required column is missing or has another type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in found:
            problems.append(f"missing {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, n_failed) for every rule, present even when nothing fails."""
    wide = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("n_failed")) for name in rules
    ])))


def with_broken_rules(df: DataFrame, rules: dict[str, Column], name: str = "broken_rules") -> DataFrame:
    names = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()])
    return df.withColumn(name, F.filter(names, lambda r: r.isNotNull()))


def _binary(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(0.0, 1.0)


def flight_rules() -> dict[str, Column]:
    text = F.substring("FL_DATE", 1, 10)
    day = F.try_to_date(text, "yyyy-MM-dd")
    readable = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day.isNotNull()
    agrees = (F.year(day) == F.col("YEAR")) & (F.month(day) == F.col("MONTH")) & (F.dayofmonth(day) == F.col("DAY_OF_MONTH"))

    def bad_clock(c: str) -> Column:
        return (F.col(c) < 0) | (F.col(c) > 2400) | (F.col(c) % 100 >= 60)

    def bad_code(c: str) -> Column:
        return ~F.coalesce(F.col(c).rlike(r"^[A-Z]{3}\z"), F.lit(False))

    return {
        "bad_date": ~F.coalesce(readable & agrees, F.lit(False)),
        "bad_clock": F.coalesce(bad_clock("CRS_DEP_TIME") | bad_clock("CRS_ARR_TIME"), F.lit(True)),
        "bad_label": _binary("DEP_DEL15"),
        "bad_flag": _binary("CANCELLED") | _binary("DIVERTED"),
        "bad_airport": bad_code("ORIGIN") | bad_code("DEST") | F.coalesce(F.col("ORIGIN") == F.col("DEST"), F.lit(False)),
    }


def validate_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts over raw flight rows; rows breaking any rule go to a quarantine table."""
    flights = require_schema(fd.read(spark, root, "flights"), FLIGHT_SCHEMA)
    rules = flight_rules()
    quarantine = with_broken_rules(flights, rules).where(F.size("broken_rules") > 0)
    quarantine.write.mode("overwrite").parquet(stage_path(spark, root, "quarantine_flights"))
    return rule_counts(flights, rules)


REPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def weather_rules() -> dict[str, Column]:
    date_ok = F.col("DATE").rlike(REPORT_TIME) & F.try_to_timestamp(
        F.col("DATE"), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    station_ok = F.col("STATION").rlike(r"^[0-9]{11}\z")
    unreadable = [F.col(c).isNotNull() & lenient_double(c).isNull() for c in fd.RAW_WEATHER_DOUBLES]
    unreadable += [F.col(c).isNotNull() & lenient_int(c).isNull() for c in fd.RAW_WEATHER_INTS]
    any_bad = unreadable[0]
    for u in unreadable[1:]:
        any_bad = any_bad | u
    return {
        "bad_date": ~F.coalesce(date_ok, F.lit(False)),
        "bad_station": ~F.coalesce(station_ok, F.lit(False)),
        "bad_measure": any_bad,
    }


def validate_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts over raw weather reports; reports with a bad time or station are
    written to a quarantine table."""
    weather = require_schema(fd.read(spark, root, "weather"), WEATHER_SCHEMA)
    rules = weather_rules()
    key_rules = {k: rules[k] for k in ("bad_date", "bad_station")}
    quarantine = with_broken_rules(weather, key_rules).where(F.size("broken_rules") > 0)
    quarantine.write.mode("overwrite").parquet(stage_path(spark, root, "quarantine_weather"))
    return rule_counts(weather, rules)
