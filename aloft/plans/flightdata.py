"""Lazy frames of the cleaning path: lookups, clean flights, hourly weather, joined rows.

These functions build plans only; nothing runs until an action. The named jobs in
``aloft.plans.cleaning`` add the stage writes; reports start from these frames so Catalyst can
prune columns and push filters all the way to the raw scans.

Inputs are a folder holding ``flights``, ``weather``, ``stations``, ``airport_codes`` and
``holidays`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.casts import lenient_double, lenient_int
from aloft.functions.timeops import (
    clock_hour,
    clock_minute,
    day_from_text,
    local_ntz,
    local_to_utc,
    shift_seconds,
    valid_zone,
    wall_seconds,
)
from aloft.operators.clean import dedupe_by_key, keep_labelled
from aloft.operators.joins import latest_per_bucket, nearest_per_key
from aloft.sources.tables import bounded_broadcast, null_if_token, read_table, table, table_rows

# Countries whose airports are in scope.
IN_SCOPE_COUNTRIES = ("United States", "Puerto Rico", "Virgin Islands")

# Text fields of the airport lookup, where the token \N stands for a missing value.
AIRPORT_TEXT_FIELDS = ["name", "city", "country", "iata", "icao", "utc_offset", "dst", "tz_database", "type", "source"]

# Flight columns kept by the cleaning step, in order. All are known before departure except
# the label and ARR_DELAY, which later steps use only under explicit cutoff rules.
CLEAN_COLUMNS = [
    "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE", "OP_UNIQUE_CARRIER",
    "OP_CARRIER_AIRLINE_ID", "OP_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME",
    "CRS_ARR_TIME", "ARR_DELAY", "DEP_DEL15", "CRS_ELAPSED_TIME", "DISTANCE", "DISTANCE_GROUP",
]
TIME_COLUMNS = ["origin_tz", "dest_tz", "dep_utc", "arr_utc", "cutoff_utc"]
CLEAN_FLIGHT_COLUMNS = CLEAN_COLUMNS + TIME_COLUMNS

# Weather measures and their numeric types after lenient conversion.
WEATHER_DOUBLES = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlyPrecipitation", "HourlySeaLevelPressure",
    "HourlyStationPressure", "HourlyVisibility",
]
WEATHER_INTS = [
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature",
    "HourlyRelativeHumidity", "HourlyWindDirection", "HourlyWindSpeed", "HourlyWindGustSpeed",
]
WEATHER_NUMERIC = WEATHER_DOUBLES + WEATHER_INTS
WEATHER_TEXTS = ["HourlyPresentWeatherType", "HourlySkyConditions"]
WEATHER_COLUMNS = WEATHER_DOUBLES + WEATHER_INTS + WEATHER_TEXTS

# Every raw measure with its numeric type, including the pressure change and tendency that the
# hourly table does not keep.
RAW_WEATHER_DOUBLES = WEATHER_DOUBLES + ["HourlyPressureChange"]
RAW_WEATHER_INTS = WEATHER_INTS + ["HourlyPressureTendency"]

JOINED_COLUMNS = CLEAN_FLIGHT_COLUMNS + ["station_id", *WEATHER_COLUMNS, "split"]

# Routine hourly report type.
ROUTINE_REPORT = "FM-15"

# A decision is made this many hours before the scheduled departure.
CUTOFF_HOURS = 2

# First year of the holdout period; earlier years train.
HOLDOUT_YEAR = 2021
HOLDOUT_START = "2021-01-01"

# A well-formed report time: yyyy-MM-ddTHH:mm:ss with a valid clock.
REPORT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Lookups (airports, stations) are broadcast only below this many rows.
LOOKUP_ROWS = 2_000_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table(root, name))


def lookup_bound(spark: SparkSession, root: str) -> int:
    """Upper bound of every airport lookup's row count: one row per airport at most."""
    return table_rows(spark, table(root, "airport_codes"))


# ---------------------------------------------------------------- airport and station lookups


def airports_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Airport lookup of in-scope countries; ``\\N`` as NULL, invalid zone names as NULL ``tz``."""
    codes = read(spark, root, "airport_codes")
    codes = codes.withColumns({c: null_if_token(c) for c in AIRPORT_TEXT_FIELDS})
    codes = codes.where(F.col("country").isin(list(IN_SCOPE_COUNTRIES)))
    return codes.withColumn("tz", F.when(valid_zone("tz_database"), F.col("tz_database")))


def airport_codes_clean_frame(spark: SparkSession, root: str) -> DataFrame:
    """In-scope airports with numeric UTC offset and validated zone."""
    a = airports_in_scope(spark, root)
    return a.select(
        "airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude", "altitude",
        F.col("utc_offset").try_cast("double").alias("utc_offset"), "dst", "tz", "type",
    )


def station_lookup_frame(spark: SparkSession, root: str) -> DataFrame:
    """Nearest weather station per in-scope ICAO airport (ties: smallest station id).

    Repeated station rows count once, NULL distances are ignored, and airports without any
    station are absent.
    """
    airports = airports_in_scope(spark, root).where(F.col("icao").isNotNull())
    stations = read(spark, root, "stations").select(
        "station_id", "neighbor_call", "distance_to_neighbor"
    ).dropDuplicates()
    pairs = airports.join(stations, airports["icao"] == stations["neighbor_call"])
    best = nearest_per_key(pairs, "icao", "distance_to_neighbor", ["station_id"])
    return best.select("icao", "iata", "station_id", "distance_to_neighbor", "country", "utc_offset", "tz")


def zone_by_code(lookup: DataFrame) -> DataFrame:
    """(iata, icao, tz): one lookup row per IATA code, the smallest ICAO when several share it."""
    rows = lookup.where(F.col("iata").isNotNull()).select("iata", "icao", "tz")
    return dedupe_by_key(rows, ["iata"], [F.col("icao").asc()])


def attach_zones(
    df: DataFrame, lookup: DataFrame, origin: str = "ORIGIN", dest: str = "DEST", bound_rows: int | None = None,
) -> DataFrame:
    """Add ``origin_tz`` and ``dest_tz`` from the lookup row of each airport code (left joins).

    The zone table has one row per airport code, so the row count is kept; it is a bounded
    lookup and is broadcast after its size is checked.
    """
    zones = bounded_broadcast(zone_by_code(lookup).select("iata", "tz"), LOOKUP_ROWS, bound_rows)
    o = zones.select(F.col("iata").alias("_o_iata"), F.col("tz").alias("origin_tz"))
    d = zones.select(F.col("iata").alias("_d_iata"), F.col("tz").alias("dest_tz"))
    out = df.join(o, df[origin] == o["_o_iata"], "left")
    out = out.join(d, out[dest] == d["_d_iata"], "left")
    return out.drop("_o_iata", "_d_iata")


# ---------------------------------------------------------------------------- flight times


def flight_time_columns(
    date_text: str = "FL_DATE", dep_clock: str = "CRS_DEP_TIME", arr_clock: str = "CRS_ARR_TIME",
    origin_tz: str = "origin_tz", dest_tz: str = "dest_tz", lead_hours: int = CUTOFF_HOURS,
    grain: str = "hour",
) -> dict[str, Column]:
    """Expressions for local and UTC departure and arrival and the decision cutoff.

    The local date is the first 10 characters of ``date_text``; clocks are unpadded ``hhmm``
    and ``2400`` is midnight ending the day. With ``grain="hour"`` minutes are dropped. The
    arrival takes the departure's date and moves one day forward when its UTC instant would
    otherwise come before the departure's (an overnight leg). The cutoff is ``lead_hours``
    before departure, subtracted from the UTC instant so clock changes cannot distort it.
    """
    day = day_from_text(date_text)
    dep_min = clock_minute(dep_clock) if grain == "minute" else 0
    arr_min = clock_minute(arr_clock) if grain == "minute" else 0
    dep_s = wall_seconds(day, clock_hour(dep_clock), dep_min)
    arr_s = wall_seconds(day, clock_hour(arr_clock), arr_min)
    dep_utc = local_to_utc(dep_s, origin_tz)
    arr_same_day = local_to_utc(arr_s, dest_tz)
    overnight = arr_same_day < dep_utc
    arr_local_s = F.when(overnight, arr_s + 86400).otherwise(arr_s)
    return {
        "dep_local": local_ntz(dep_s),
        "arr_local": local_ntz(arr_local_s),
        "dep_utc": dep_utc,
        "arr_utc": local_to_utc(arr_local_s, dest_tz),
        "cutoff_utc": shift_seconds(dep_utc, -3600 * lead_hours),
    }


def flight_times_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every flight row (repeats kept) with local and UTC departure, arrival and cutoff."""
    flights = read(spark, root, "flights").select("FL_DATE", "CRS_DEP_TIME", "CRS_ARR_TIME", "ORIGIN", "DEST")
    df = attach_zones(flights, station_lookup_frame(spark, root), bound_rows=lookup_bound(spark, root))
    t = flight_time_columns()
    return df.select(
        "FL_DATE", "CRS_DEP_TIME", "CRS_ARR_TIME", "ORIGIN", "DEST",
        *[t[c].alias(c) for c in ["dep_local", "arr_local", "dep_utc", "arr_utc", "cutoff_utc"]],
    )


def labelled_flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flight rows with a label that were not cancelled (all columns, repeats kept)."""
    return keep_labelled(read(spark, root, "flights"))


def timed_flights(rows: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Projected flight rows with origin and destination zones and UTC times; rows without
    all three times (unknown airport, missing or invalid zone) are dropped."""
    df = attach_zones(rows, lookup, bound_rows=bound_rows)
    t = flight_time_columns()
    # The times are known exactly when these are; a filter on the times would compute each of them twice.
    df = df.where("CRS_DEP_TIME is not null and CRS_ARR_TIME is not null and origin_tz is not null and dest_tz is not null")
    df = df.where(day_from_text("FL_DATE").isNotNull())
    df = df.withColumns({c: t[c] for c in ["dep_utc", "arr_utc", "cutoff_utc"]})
    return df.select(*CLEAN_FLIGHT_COLUMNS)


def clean_flights_from(flights: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Labelled, uncancelled, de-duplicated flights with UTC times, from raw flight rows.

    Rows without all three times are dropped, in every year alike. The de-duplication runs
    after the projection to the kept columns, so rows that differ only in post-departure
    columns count as repeats.
    """
    rows = keep_labelled(flights).select(*CLEAN_COLUMNS).dropDuplicates()
    return timed_flights(rows, lookup, bound_rows)


def clean_flights_frame(spark: SparkSession, root: str) -> DataFrame:
    return clean_flights_from(read(spark, root, "flights"), station_lookup_frame(spark, root), lookup_bound(spark, root))


# ---------------------------------------------------------------------------- weather


def weather_casts_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report (repeats kept) with its measures converted leniently to numbers."""
    w = read(spark, root, "weather")
    return w.select(
        "STATION", "DATE", "REPORT_TYPE",
        *[lenient_double(c).alias(c) for c in RAW_WEATHER_DOUBLES],
        *[lenient_int(c).alias(c) for c in RAW_WEATHER_INTS],
    )


def report_bucket_seconds(date_text: str = "DATE") -> Column:
    """Wall-clock seconds of the hour after a report's local hour; NULL for an unreadable time."""
    t = F.col(date_text)
    day = day_from_text(t)
    hour = F.substring(t, 12, 2).try_cast("int")
    return F.when(t.rlike(REPORT_TIME_TEXT), wall_seconds(day, hour + 1))


def serving_stations(lookup: DataFrame) -> DataFrame:
    """(station_id, icao, iata, tz) of stations that serve an airport with a known zone."""
    return lookup.where(F.col("tz").isNotNull()).select("station_id", "icao", "iata", "tz")


def routine_reports(weather: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Routine reports of stations that serve an airport, one row per served airport.

    The station filter is a join against a bounded broadcast lookup, applied before any
    shuffle; the report-type filter is pushed into the Parquet scan.
    """
    serving = bounded_broadcast(serving_stations(lookup), LOOKUP_ROWS, bound_rows)
    raw = weather.where(F.col("REPORT_TYPE") == ROUTINE_REPORT).select("STATION", "DATE", *WEATHER_COLUMNS)
    return raw.join(serving, raw["STATION"] == serving["station_id"])


def latest_reports(weather: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """The latest routine report per (airport, UTC hour bucket), measures still as text.

    Reports are bucketed to the next local hour in the airport's zone, then reduced to the
    latest report per bucket with an aggregate that combines map-side before the shuffle, so
    several reports of one station and hour collapse before they move.
    """
    routine = routine_reports(weather, lookup, bound_rows)
    routine = routine.withColumn("bucket_utc", local_to_utc(report_bucket_seconds("DATE"), "tz"))
    return later_reports(routine.where(F.col("bucket_utc").isNotNull()))


def later_reports(reports: DataFrame) -> DataFrame:
    """One report per (airport, hour bucket), the latest. Merging parts that were reduced apart gives
    the same as reducing all reports at once."""
    return latest_per_bucket(reports, keys=["icao", "bucket_utc"], order=["DATE", *WEATHER_COLUMNS],
                             payload=["DATE", "iata", "station_id", *WEATHER_COLUMNS])


def with_measures(reports: DataFrame) -> DataFrame:
    """Reports with their measures cast to numbers."""
    return reports.select(
        "icao", "iata", "station_id", "bucket_utc",
        *[lenient_double(c).alias(c) for c in WEATHER_DOUBLES],
        *[lenient_int(c).alias(c) for c in WEATHER_INTS],
        *WEATHER_TEXTS,
    )


def hourly_weather_from(weather: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """One routine report per (airport, UTC hour bucket): the latest, measures cast to numbers."""
    return with_measures(latest_reports(weather, lookup, bound_rows))


def hourly_weather_frame(spark: SparkSession, root: str, lookup: DataFrame | None = None) -> DataFrame:
    lookup = lookup if lookup is not None else station_lookup_frame(spark, root)
    return hourly_weather_from(read(spark, root, "weather"), lookup, lookup_bound(spark, root))


# ---------------------------------------------------------------------------- joined rows


def split_label(year: str = "YEAR") -> Column:
    """'train' before the holdout year, else 'test'."""
    return F.when(F.col(year) < HOLDOUT_YEAR, F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, year: str = "YEAR") -> DataFrame:
    return df.withColumn("split", split_label(year))


def reports_at_cutoff(hourly: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Hourly reports keyed by the (origin, cutoff) they hold for, as ``_iata`` and ``_bucket``.

    The origin airport is the lookup row of an IATA code (smallest ICAO if several); its hourly row
    whose bucket equals the cutoff is the last routine report in the hour before the cutoff.
    """
    chosen = bounded_broadcast(zone_by_code(lookup).select("icao"), LOOKUP_ROWS, bound_rows)
    return hourly.join(chosen, "icao", "left_semi").select(
        F.col("iata").alias("_iata"), F.col("bucket_utc").alias("_bucket"), "station_id", *WEATHER_COLUMNS)


def join_weather(flights: DataFrame, hourly: DataFrame, lookup: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Left-join each flight to its origin airport's last routine report before the cutoff.

    No carry-forward: no report in that hour gives NULL weather. The row count is kept because hourly
    rows are unique per (icao, bucket). The join is a shuffle on (airport, hour), which spreads even
    a hub airport's flights over many hours.
    """
    weather = reports_at_cutoff(hourly, lookup, bound_rows)
    joined = flights.join(
        weather, (flights["ORIGIN"] == weather["_iata"]) & (flights["cutoff_utc"] == weather["_bucket"]), "left"
    )
    return joined.select(*flights.columns, "station_id", *WEATHER_COLUMNS, split_label().alias("split"))


def joined_frame(spark: SparkSession, root: str) -> DataFrame:
    lookup = station_lookup_frame(spark, root)
    return join_weather(
        clean_flights_frame(spark, root), hourly_weather_frame(spark, root, lookup), lookup, lookup_bound(spark, root)
    )


def training_rows(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("split") == "train")
