"""Declared schemas of the input tables and a reader that never infers types.

Every job reads its inputs through :func:`read_table`, so a file whose columns drift
from the declared types fails at read time instead of silently changing results.
Only the columns a job selects are decoded: Parquet column pruning and filter
pushdown apply because the read is a plain ``spark.read.schema(...).parquet(...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of each table, in file column order.
SCHEMAS: dict[str, str] = {
    "taxi_trips": (
        "trip_id BIGINT, medallion STRING, hack_license STRING, vendor_id STRING, "
        "rate_code INT, store_and_fwd_flag STRING, pickup_datetime TIMESTAMP_NTZ, "
        "dropoff_datetime TIMESTAMP_NTZ, passenger_count INT, trip_time_in_secs INT, "
        "trip_distance DOUBLE, pickup_longitude DOUBLE, pickup_latitude DOUBLE, "
        "dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, pickup_zone INT, "
        "dropoff_zone INT, ingested_at TIMESTAMP_NTZ"),
    "taxi_fares": (
        "trip_id BIGINT, medallion STRING, hack_license STRING, pickup_datetime TIMESTAMP_NTZ, "
        "payment_type STRING, fare_amount DOUBLE, surcharge DOUBLE, mta_tax DOUBLE, "
        "tip_amount DOUBLE, tolls_amount DOUBLE, total_amount DOUBLE, updated_at TIMESTAMP_NTZ"),
    "meter_events": (
        "event_id BIGINT, medallion STRING, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "status STRING, latitude DOUBLE, longitude DOUBLE, speed_kph DOUBLE"),
    "trip_feedback": (
        "feedback_id BIGINT, trip_id BIGINT, submitted_at TIMESTAMP_NTZ, rating INT, "
        "lang STRING, channel STRING, tags ARRAY<STRING>, comment STRING"),
    "taxi_zones": (
        "zone_id INT, borough STRING, zone_name STRING, service_zone STRING, "
        "min_lat DOUBLE, min_lon DOUBLE, max_lat DOUBLE, max_lon DOUBLE"),
    "weather_hourly": (
        "station_id INT, obs_time TIMESTAMP_NTZ, temp_c DOUBLE, precip_mm DOUBLE, "
        "snow_cm DOUBLE, wind_kph DOUBLE, conditions STRING"),
    "erasure_requests": "request_id BIGINT, hack_license STRING, requested_at TIMESTAMP_NTZ",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
