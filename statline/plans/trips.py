"""Taxi data preparation: validation and quarantine of raw trips, the current-fare
table, the trip fact table, zone filling, weather cleaning, feedback cleaning,
incremental loads and the fare version history.

The building blocks (``clean_trips``, ``current_fares``, ``fact_rows`` ...) are
plain DataFrame functions reused by the analytics jobs; the ``*_job`` style
functions with a ``(spark, tables_dir)`` signature also write their tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.text import collapse_space, lower_code, nfc, upper_code
from statline.functions.time import hour_floor, iso_weekday, month_start
from statline.session import new_run_dir
from statline.sources.sinks import write_partitioned
from statline.sources.tables import read_table
from statline.streaming.state_tables import next_version, read_state, versioned_sink

# ---------------------------------------------------------------------------
# Trip validation
# ---------------------------------------------------------------------------

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def rule_checks() -> list[tuple[str, Column]]:
    """Validation rules as (name, broken-condition) pairs, in reporting order."""
    bad_pos = F.lit(False)
    for c in COORDS:
        bad_pos = bad_pos | F.col(c).isNull() | (F.col(c) == 0.0)
    return [
        ("no_dropoff", F.col("dropoff_datetime").isNull()),
        ("negative_duration", F.col("dropoff_datetime") < F.col("pickup_datetime")),
        ("zero_time", F.col("trip_time_in_secs") <= 0),
        ("bad_distance", (F.col("trip_distance") <= 0) | (F.col("trip_distance") > 100)),
        ("bad_passengers", ~F.col("passenger_count").between(1, 6)),
        ("bad_rate", F.col("rate_code").isNull() | ~F.col("rate_code").between(1, 5)),
        ("no_position", bad_pos),
    ]


def broken_rules(df: DataFrame) -> Column:
    """Array of the names of the rules a row breaks (empty for a clean row)."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rule_checks()])
    return F.filter(arr, lambda x: x.isNotNull())


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id (rows sharing a trip_id are copies)."""
    return trips.dropDuplicates(["trip_id"])


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips passing every rule, one per trip_id, with the flag normalised and
    ``pickup_date`` added. Filters run before the de-duplication shuffle."""
    ok = F.size(broken_rules(trips)) == 0
    return (distinct_trips(trips.where(ok))
            .withColumn("store_and_fwd_flag", upper_code("store_and_fwd_flag"))
            .withColumn("pickup_date", F.to_date("pickup_datetime")))


CLEAN_TRIP_COLUMNS = [
    "trip_id", "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "pickup_zone", "dropoff_zone", "ingested_at", "pickup_date"]

CLEAN_TRIPS_DDL = (
    "trip_id BIGINT, medallion STRING, hack_license STRING, vendor_id STRING, rate_code INT, "
    "store_and_fwd_flag STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_time_in_secs INT, trip_distance DOUBLE, pickup_longitude DOUBLE, "
    "pickup_latitude DOUBLE, dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, pickup_zone INT, "
    "dropoff_zone INT, ingested_at TIMESTAMP_NTZ, pickup_date DATE")

_RULE_SQL = """
  SELECT trip_id, 'no_dropoff' AS rule FROM t WHERE dropoff_datetime IS NULL
  UNION SELECT trip_id, 'negative_duration' FROM t WHERE dropoff_datetime < pickup_datetime
  UNION SELECT trip_id, 'zero_time' FROM t WHERE trip_time_in_secs <= 0
  UNION SELECT trip_id, 'bad_distance' FROM t WHERE trip_distance <= 0 OR trip_distance > 100
  UNION SELECT trip_id, 'bad_passengers' FROM t WHERE passenger_count NOT BETWEEN 1 AND 6
  UNION SELECT trip_id, 'bad_rate' FROM t WHERE rate_code IS NULL OR rate_code NOT BETWEEN 1 AND 5
  UNION SELECT trip_id, 'no_position' FROM t WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL
     OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR pickup_longitude = 0
     OR pickup_latitude = 0 OR dropoff_longitude = 0 OR dropoff_latitude = 0
"""

TRIP_QUALITY_VIOLATIONS_SQL = "WITH t AS (SELECT * FROM taxi_trips)" + _RULE_SQL

LOAD_TRIPS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips), bad AS ({_RULE_SQL})
SELECT trip_id, medallion, hack_license, vendor_id, rate_code,
       upper(trim(store_and_fwd_flag)) AS store_and_fwd_flag, pickup_datetime, dropoff_datetime,
       passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, pickup_zone, dropoff_zone, ingested_at,
       CAST(pickup_datetime AS DATE) AS pickup_date
FROM t WHERE trip_id NOT IN (SELECT trip_id FROM bad)
"""


def trip_quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip and broken validation rule, for the quarantine report."""
    trips = read_table(spark, tables_dir, "taxi_trips")
    return (trips.select("trip_id", F.explode(broken_rules(trips)).alias("rule"))
            .dropDuplicates(["trip_id", "rule"]))


def write_trip_tables(trips: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table (partitioned by pickup_date) and the quarantine table
    (each bad trip once, with the rules it broke). Overwrites a previous run in
    ``out_dir``, so a rerun never appends twice."""
    clean_path, bad_path = f"{out_dir}/trips_clean", f"{out_dir}/trips_quarantine"
    write_partitioned(clean_trips(trips).select(*CLEAN_TRIP_COLUMNS), clean_path,
                      "pickup_date", "trip_id")
    bad = trips.withColumn("broken_rules", broken_rules(trips)).where(F.size("broken_rules") > 0)
    (distinct_trips(bad).write.mode("overwrite").parquet(bad_path))
    return clean_path, bad_path


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read raw trips with the declared schema, validate, quarantine bad rows, drop
    repeats and write the clean trip table; returns the stored clean table."""
    clean_path, _ = write_trip_tables(read_table(spark, tables_dir, "taxi_trips"),
                                      new_run_dir(spark, "load_trips"))
    return spark.read.schema(CLEAN_TRIPS_DDL).parquet(clean_path).select(*CLEAN_TRIP_COLUMNS)


# ---------------------------------------------------------------------------
# Current fares (upsert) and fact table
# ---------------------------------------------------------------------------

FARE_AMOUNTS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]
FARE_COLUMNS = ["trip_id", "medallion", "hack_license", "pickup_datetime", "payment_type",
                *FARE_AMOUNTS, "updated_at"]


#: Records of a trip are ordered by these columns in turn, nulls lowest; the greatest one is current.
FARE_ORDER = ["updated_at", "total_amount", "fare_amount", "tip_amount", "payment_type", "surcharge",
              "mta_tax", "tolls_amount", "medallion", "hack_license", "pickup_datetime"]


def current_fares(fares: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest fare record per trip_id plus ``n_versions`` (distinct updated_at).

    With ``columns``, only trip_id and these are returned, and no fare column is read that
    neither they nor the order before them need. One grouped aggregate (partial aggregation
    before the shuffle) picks the greatest record.
    """
    norm = fares.withColumn("payment_type", upper_code("payment_type"))
    wanted = columns or [c for c in FARE_COLUMNS if c != "trip_id"]
    needed = FARE_ORDER[:max(4, *(FARE_ORDER.index(c) + 1 for c in wanted))]
    record = F.max(F.struct(*needed)).alias("r")
    if columns:
        return norm.groupBy("trip_id").agg(record).select("trip_id", *(f"r.{c}" for c in columns))
    return (norm.groupBy("trip_id").agg(record, F.count_distinct("updated_at").cast("int").alias("n_versions"))
            .select("trip_id", *(f"r.{c}" for c in wanted), "n_versions"))


UPSERT_FARES_SQL = """
WITH f AS (SELECT DISTINCT trip_id, medallion, hack_license, pickup_datetime,
                  upper(trim(payment_type)) AS payment_type, fare_amount, surcharge, mta_tax,
                  tip_amount, tolls_amount, total_amount, updated_at FROM taxi_fares),
r AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC,
             total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST,
             payment_type DESC NULLS LAST, surcharge DESC, mta_tax DESC, tolls_amount DESC) AS rn,
             count(DISTINCT updated_at) OVER (PARTITION BY trip_id) AS n_versions FROM f)
SELECT trip_id, medallion, hack_license, pickup_datetime, payment_type, fare_amount, surcharge,
       mta_tax, tip_amount, tolls_amount, total_amount, updated_at, n_versions::INT AS n_versions
FROM r WHERE rn = 1
"""

CURRENT_FARES_STATE_DDL = (
    "trip_id BIGINT, r STRUCT<trip_id: BIGINT, medallion: STRING, hack_license: STRING, "
    "pickup_datetime: TIMESTAMP_NTZ, payment_type: STRING, fare_amount: DOUBLE, "
    "surcharge: DOUBLE, mta_tax: DOUBLE, tip_amount: DOUBLE, tolls_amount: DOUBLE, "
    "total_amount: DOUBLE, updated_at: TIMESTAMP_NTZ>, versions ARRAY<TIMESTAMP_NTZ>")


def fare_state(rows: DataFrame) -> DataFrame:
    """Fare records as rows of the current-fare table, one for each record."""
    return rows.withColumn("payment_type", upper_code("payment_type")).select(
        "trip_id", F.struct(*FARE_COLUMNS).alias("r"), F.array_compact(F.array("updated_at")).alias("versions"))


def newest_fares(state: DataFrame) -> DataFrame:
    """One row per trip_id from rows of the current-fare table: the greatest record and all version times."""
    record = F.struct(*(F.col(f"r.{c}") for c in FARE_ORDER))
    return (state.select("trip_id", record.alias("k"), "versions").groupBy("trip_id").agg(
        F.max("k").alias("k"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
        .select("trip_id", F.struct("trip_id", *(F.col(f"k.{c}") for c in FARE_COLUMNS[1:])).alias("r"), "versions"))


def merge_fares(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of fare records into the current-fare state keyed by trip_id.

    The merge is a max over the records' order plus a union of version times, so it
    is idempotent, commutative and associative: any split into batches, in any
    order, and any replay of a batch give the same state.
    """
    new = fare_state(batch)
    return newest_fares(new if state is None else state.unionByName(new))


def fares_from_state(state: DataFrame) -> DataFrame:
    return state.select("r.*", F.size("versions").cast("int").alias("n_versions"))


def upsert_fare_records(fares: DataFrame, store: str, n_batches: int = 2) -> DataFrame:
    """Merge fare records into the current-fare table in folder ``store``, batch by batch.

    The table is made by the first run, and later runs insert and update by trip_id. Records
    are cut into ``n_batches`` batches by a row hash (so not in time order). Each batch
    commits a new version of the table. After a stop the same call goes on from the last
    committed one, and merging a record again changes nothing.
    """
    spark = fares.sparkSession
    schemas = {"fares": CURRENT_FARES_STATE_DDL}
    merge = versioned_sink(store, schemas, lambda old, new: {"fares": merge_fares(old and old["fares"], new)})
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in fares.columns]), F.lit(n_batches))
    for b in range(n_batches):
        merge(fares.where(bucket == b), next_version(spark, store))
    return fares_from_state(read_state(spark, store, schemas)["fares"])


def upsert_fares(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the fare feed into the current-fare table in ``store`` (a fresh folder by default)."""
    return upsert_fare_records(read_table(spark, tables_dir, "taxi_fares"), store or new_run_dir(spark, "current_fares"))


FACT_COLUMNS = [
    "trip_id", "medallion", "hack_license", "vendor_id", "rate_code", "pickup_datetime",
    "pickup_hour", "weekday", "passenger_count", "trip_distance", "minutes", "pickup_zone",
    "dropoff_zone", "payment_type", "fare_amount", "tip_amount", "total_amount", "tipped",
    "tip_rate"]


def fact_rows(trips: DataFrame, fares: DataFrame, zones: DataFrame | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Clean trips joined to their current fare, with derived tip and time fields.

    Both sides are keyed by trip_id after their de-duplication aggregates, so the
    join reuses that hash partitioning instead of shuffling again. With ``zones``,
    ``pickup_zone_filled`` and ``dropoff_zone_filled`` are added as in
    :func:`fill_zones`. ``also`` names further trip columns to keep.
    """
    t = clean_trips(trips)
    extra = list(also)
    if zones is not None:
        t = fill_zones(t, zones)
        extra += ["pickup_zone_filled", "dropoff_zone_filled"]
    t = t.select(
        "trip_id", "medallion", "hack_license", "vendor_id", "rate_code", "pickup_datetime",
        "passenger_count", "trip_distance", "trip_time_in_secs", "pickup_zone", "dropoff_zone",
        *extra)
    f = current_fares(fares, ["payment_type", "fare_amount", "tip_amount", "total_amount"])
    j = t.join(f, "trip_id", "inner")
    tip = F.col("tip_amount")
    return j.select(
        "trip_id", "medallion", "hack_license", "vendor_id", "rate_code", "pickup_datetime",
        F.hour("pickup_datetime").alias("pickup_hour"),
        iso_weekday("pickup_datetime").alias("weekday"),
        "passenger_count", "trip_distance",
        (F.col("trip_time_in_secs") / 60.0).alias("minutes"),
        "pickup_zone", "dropoff_zone", "payment_type", "fare_amount", "tip_amount", "total_amount",
        F.when(tip.isNull(), F.lit(None).cast("boolean")).otherwise(tip > 0).alias("tipped"),
        F.when(tip.isNotNull() & (F.col("fare_amount") != 0),
               tip / F.col("fare_amount")).alias("tip_rate"),
        *extra)


def facts(spark: SparkSession, tables_dir: str, with_zones: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """The trip fact table computed from the raw tables (lazy; not written)."""
    zones = read_table(spark, tables_dir, "taxi_zones") if with_zones else None
    return fact_rows(read_table(spark, tables_dir, "taxi_trips"),
                     read_table(spark, tables_dir, "taxi_fares"), zones, also)


TRIP_FARE_FACTS_SQL = f"""
WITH clean AS ({LOAD_TRIPS_SQL}),
cur AS ({UPSERT_FARES_SQL})
SELECT c.trip_id, c.medallion, c.hack_license, c.vendor_id, c.rate_code, c.pickup_datetime,
       hour(c.pickup_datetime)::INT AS pickup_hour, isodow(c.pickup_datetime)::INT AS weekday,
       c.passenger_count, c.trip_distance, c.trip_time_in_secs / 60.0 AS minutes,
       c.pickup_zone, c.dropoff_zone, f.payment_type, f.fare_amount, f.tip_amount, f.total_amount,
       CASE WHEN f.tip_amount IS NULL THEN NULL ELSE f.tip_amount > 0 END AS tipped,
       CASE WHEN f.tip_amount IS NULL OR f.fare_amount = 0 THEN NULL
            ELSE f.tip_amount / f.fare_amount END AS tip_rate
FROM clean c JOIN cur f USING (trip_id)
"""

FACTS_DDL = (
    "trip_id BIGINT, medallion STRING, hack_license STRING, vendor_id STRING, rate_code INT, "
    "pickup_datetime TIMESTAMP_NTZ, pickup_hour INT, weekday INT, passenger_count INT, "
    "trip_distance DOUBLE, minutes DOUBLE, pickup_zone INT, dropoff_zone INT, "
    "payment_type STRING, fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE, "
    "tipped BOOLEAN, tip_rate DOUBLE, pickup_month DATE")


def write_facts(df: DataFrame, path: str) -> None:
    write_partitioned(df.withColumn("pickup_month", month_start("pickup_datetime")), path,
                      "pickup_month", "trip_id")


def trip_fare_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table, write it partitioned by pickup month, return the stored copy."""
    path = new_run_dir(spark, "trip_fare_facts") + "/facts"
    write_facts(facts(spark, tables_dir), path)
    return spark.read.schema(FACTS_DDL).parquet(path).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Zones
# ---------------------------------------------------------------------------

UNKNOWN_ZONE, OUTSIDE_ZONE = 264, 265


def zone_boxes(zones: DataFrame) -> DataFrame:
    return zones.where(F.col("min_lat").isNotNull() & F.col("min_lon").isNotNull()
                       & F.col("max_lat").isNotNull() & F.col("max_lon").isNotNull()) \
        .select("zone_id", "min_lat", "min_lon", "max_lat", "max_lon")


# Latitude cell size (degrees) for the zone lookup join.
ZONE_CELL_DEG = 0.01


def fill_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``pickup_zone_filled``, ``dropoff_zone_filled`` and ``filled_from``.

    Points are looked up in the zone boxes with a broadcast hash join on latitude
    cells: each box is listed under the cells its latitude range covers, and only
    rows that miss a zone get a cell key, so the other rows pass through the join
    untouched. The zone table is a city dimension, so broadcasting it is bounded.
    """
    boxes = zone_boxes(zones)
    first = F.floor(F.col("min_lat") / ZONE_CELL_DEG).cast("long")
    last = F.floor(F.col("max_lat") / ZONE_CELL_DEG).cast("long")
    cells = boxes.select("*", F.explode(F.sequence(first, last)).alias("cell"))
    out = trips
    for end in ("pickup", "dropoff"):
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        b = cells.select(*[F.col(c).alias(f"_{end}_{c}") for c in cells.columns])
        need = F.col(f"{end}_zone").isNull() & lat.isNotNull() & lon.isNotNull()
        out = out.withColumn(f"_{end}_key", F.when(need, F.floor(lat / ZONE_CELL_DEG).cast("long")))
        cond = ((F.col(f"_{end}_key") == F.col(f"_{end}_cell"))
                & (lat >= F.col(f"_{end}_min_lat")) & (lat < F.col(f"_{end}_max_lat"))
                & (lon >= F.col(f"_{end}_min_lon")) & (lon < F.col(f"_{end}_max_lon")))
        out = out.join(F.broadcast(b), cond, "left")
        no_fix = lat.isNull() | lon.isNull() | ((lat == 0.0) & (lon == 0.0))
        filled = F.coalesce(
            F.col(f"{end}_zone"), F.col(f"_{end}_zone_id"),
            F.when(no_fix, F.lit(UNKNOWN_ZONE)).otherwise(F.lit(OUTSIDE_ZONE)))
        out = out.withColumn(f"{end}_zone_filled", filled.cast("int")).drop(*b.columns, f"_{end}_key")
    both = F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
    return out.withColumn("filled_from", F.when(both, "meter").otherwise("coordinates"))


FILL_TRIP_ZONES_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trips), z AS (SELECT * FROM taxi_zones WHERE min_lat IS NOT NULL)
SELECT trip_id,
  coalesce(pickup_zone, (SELECT min(zone_id) FROM z WHERE pickup_latitude >= min_lat AND pickup_latitude < max_lat
      AND pickup_longitude >= min_lon AND pickup_longitude < max_lon),
      CASE WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL
           OR (pickup_latitude = 0 AND pickup_longitude = 0) THEN 264 ELSE 265 END)::INT AS pickup_zone_filled,
  coalesce(dropoff_zone, (SELECT min(zone_id) FROM z WHERE dropoff_latitude >= min_lat AND dropoff_latitude < max_lat
      AND dropoff_longitude >= min_lon AND dropoff_longitude < max_lon),
      CASE WHEN dropoff_latitude IS NULL OR dropoff_longitude IS NULL
           OR (dropoff_latitude = 0 AND dropoff_longitude = 0) THEN 264 ELSE 265 END)::INT AS dropoff_zone_filled,
  CASE WHEN pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL THEN 'meter' ELSE 'coordinates' END AS filled_from
FROM t
"""


def fill_trip_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing pickup and dropoff zones from coordinates using the zone boxes."""
    trips = distinct_trips(read_table(spark, tables_dir, "taxi_trips"))
    return fill_zones(trips, read_table(spark, tables_dir, "taxi_zones")).select(
        "trip_id", "pickup_zone_filled", "dropoff_zone_filled", "filled_from")


# ---------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------

WEATHER_VALUES = ["temp_c", "precip_mm", "snow_cm", "wind_kph", "conditions"]


def clean_weather(weather: DataFrame) -> DataFrame:
    """One reading per station and hour (earliest obs_time wins), glitch temperatures nulled."""
    w = weather.withColumn("obs_hour", hour_floor("obs_time"))
    rec = F.struct("obs_time", *WEATHER_VALUES)
    g = w.groupBy("station_id", "obs_hour").agg(F.min_by(rec, F.col("obs_time")).alias("r"))
    t = F.col("r.temp_c")
    return g.select("station_id", "obs_hour", F.col("r.obs_time").alias("obs_time"),
                    F.when((t >= -60) & (t <= 60), t).alias("temp_c"),
                    *[F.col(f"r.{c}").alias(c) for c in WEATHER_VALUES[1:]])


WEATHER_CLEAN_HOURLY_SQL = """
SELECT station_id, obs_hour,
       CASE WHEN temp_c BETWEEN -60 AND 60 THEN temp_c END AS temp_c, precip_mm, snow_cm, wind_kph, conditions
FROM (SELECT *, date_trunc('hour', obs_time) AS obs_hour,
             row_number() OVER (PARTITION BY station_id, date_trunc('hour', obs_time) ORDER BY obs_time) rn
      FROM weather_hourly) WHERE rn = 1
"""


def weather_clean_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hourly weather: one reading per station and hour, glitches removed."""
    return clean_weather(read_table(spark, tables_dir, "weather_hourly")).drop("obs_time")


def gap_filled_weather(weather: DataFrame) -> DataFrame:
    """Complete hourly grid per station with values carried forward.

    The grid is generated per station from its first to last hour (``sequence`` +
    ``explode``, no driver loop), joined to the readings, and each value takes the
    last non-null value at or before the hour (``last(..., ignorenulls)`` over a
    running window per station).
    """
    clean = clean_weather(weather).drop("obs_time")
    span = clean.groupBy("station_id").agg(F.min("obs_hour").alias("a"), F.max("obs_hour").alias("b"))
    grid = span.select("station_id", F.explode(F.sequence(
        "a", "b", F.expr("INTERVAL 1 HOUR"))).alias("obs_hour"))
    j = grid.join(clean.withColumn("_has", F.lit(True)), ["station_id", "obs_hour"], "left")
    w = Window.partitionBy("station_id").orderBy("obs_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "station_id", "obs_hour",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in WEATHER_VALUES],
        F.col("_has").isNull().alias("imputed"))


WEATHER_GAP_FILL_SQL = f"""
WITH c AS ({WEATHER_CLEAN_HOURLY_SQL}),
span AS (SELECT station_id, min(obs_hour) a, max(obs_hour) b FROM c GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS obs_hour FROM span),
j AS (SELECT g.station_id, g.obs_hour, c.temp_c, c.precip_mm, c.snow_cm, c.wind_kph, c.conditions,
             c.station_id IS NULL AS imputed
      FROM grid g LEFT JOIN c ON c.station_id = g.station_id AND c.obs_hour = g.obs_hour)
SELECT station_id, obs_hour,
  last_value(temp_c IGNORE NULLS) OVER w AS temp_c, last_value(precip_mm IGNORE NULLS) OVER w AS precip_mm,
  last_value(snow_cm IGNORE NULLS) OVER w AS snow_cm, last_value(wind_kph IGNORE NULLS) OVER w AS wind_kph,
  last_value(conditions IGNORE NULLS) OVER w AS conditions, imputed
FROM j WINDOW w AS (PARTITION BY station_id ORDER BY obs_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather grid per station with missing hours imputed by carry-forward."""
    return gap_filled_weather(read_table(spark, tables_dir, "weather_hourly"))


# ---------------------------------------------------------------------------
# Feedback
# ---------------------------------------------------------------------------

def load_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rider feedback and flag whether it names a known trip."""
    fb = read_table(spark, tables_dir, "trip_feedback")
    known = read_table(spark, tables_dir, "taxi_trips").select("trip_id").distinct() \
        .withColumn("known_trip", F.lit(True))
    cc = collapse_space(nfc("comment"))
    out = fb.select("feedback_id", "trip_id", "submitted_at", "rating", "lang",
                    lower_code("channel").alias("channel"), "tags", cc.alias("comment_clean"))
    out = out.withColumn("n_words", F.when(F.col("comment_clean").isNull(), 0)
                         .otherwise(F.size(F.split("comment_clean", " "))).cast("int"))
    return (out.join(known, "trip_id", "left")
            .select("feedback_id", "trip_id", "submitted_at", "rating", "lang", "channel", "tags",
                    "comment_clean", "n_words",
                    F.coalesce("known_trip", F.lit(False)).alias("known_trip")))


def chi_square_sql(source: str, a: str, b: str) -> str:
    """DuckDB form of the chi-square independence test over the full level grid."""
    return f"""
WITH src AS ({source}),
cells AS (SELECT {a} AS a, {b} AS b, count(*) AS o FROM src WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2),
ra AS (SELECT a, sum(o) AS r FROM cells GROUP BY a),
cb AS (SELECT b, sum(o) AS c FROM cells GROUP BY b),
n AS (SELECT sum(o) AS n FROM cells),
grid AS (SELECT ra.a, cb.b, r, c FROM ra CROSS JOIN cb)
SELECT (SELECT n FROM n)::BIGINT AS n, (SELECT count(*) FROM ra)::INT AS n_rows,
       (SELECT count(*) FROM cb)::INT AS n_cols,
       sum(power(coalesce(o, 0) - r * c / (SELECT n FROM n), 2) / (r * c / (SELECT n FROM n))) AS statistic,
       (((SELECT count(*) FROM ra) - 1) * ((SELECT count(*) FROM cb) - 1))::INT AS dof
FROM grid LEFT JOIN cells USING (a, b)
"""


def profile_sql(source: str, cols: list[str]) -> str:
    """DuckDB form of a column profile with interpolated quartiles."""
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM src" for c in cols)
    return f"""
WITH src AS ({source}),
l AS ({longs}),
v AS (SELECT column_name, value, CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END AS x FROM l)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL) AS n_null, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
"""


def correlations_sql(source: str, cols: list[str]) -> str:
    """DuckDB form of pairwise covariance and correlation (pairs in column order)."""
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
                f"covar_samp({a}, {b}) AS covariance, "
                f"CASE WHEN var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
                f"THEN corr({a}, {b}) END AS correlation FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL ".join(parts)
