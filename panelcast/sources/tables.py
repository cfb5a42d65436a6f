"""Schemas, readers and schema validation for the input tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.session import run_concurrently
from panelcast.sources.storage import exists, is_complete, read_json, write_json

_BOOKING_FIELDS = "visit_datetime timestamp_ntz, reserve_datetime timestamp_ntz, reserve_visitors bigint"
_COORDINATE_FIELDS = "latitude double, longitude double"

# The eight tables that arrive as CSV files. `air` is the primary feed and `hpg` the secondary.
RAW_SCHEMAS = {
    "air_visit_data": "air_store_id string, visit_date date, visitors bigint",
    "air_reserve": f"air_store_id string, {_BOOKING_FIELDS}",
    "hpg_reserve": f"hpg_store_id string, {_BOOKING_FIELDS}",
    "store_id_relation": "air_store_id string, hpg_store_id string",
    "air_store_info": (
        f"air_store_id string, air_genre_name string, air_area_name string, {_COORDINATE_FIELDS}"
    ),
    "hpg_store_info": (
        f"hpg_store_id string, hpg_genre_name string, hpg_area_name string, {_COORDINATE_FIELDS}"
    ),
    "date_info": "calendar_date date, day_of_week string, holiday_flg int",
    "sample_submission": "id string, visitors double",
}

SCHEMAS = {
    **RAW_SCHEMAS,
    "name_merges": "old_name string, new_name string, name_kind string",
    "feed_lines": (
        "line_id bigint, feed string, file_name string, received_at timestamp_ntz, raw_line string"
    ),
}

FORECAST_INPUTS = [*RAW_SCHEMAS, "name_merges"]

# Optional table that overrides the default ``outage`` and ``festival`` periods from the settings.
PERIODS = "periods"
PERIODS_SCHEMA = "kind string, first_date date, last_date date"


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def validate_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate schemas, raising one ``InputError`` that lists all missing tables, missing columns and type mismatches."""
    checks = [
        partial(_find_schema_errors, spark, data_dir, name) for name in table_names
    ]
    errors = [
        error
        for table_errors in run_concurrently(spark, checks)
        for error in table_errors
    ]
    if errors:
        raise InputError(f"Unusable inputs in {data_dir}: {'; '.join(errors)}")


def register_run_inputs(spark: SparkSession, inputs: dict, run_dir: str) -> None:
    """Record input metadata in ``run_dir``. Raise ``InputError`` if different inputs are already recorded."""
    metadata_path = f"{run_dir}/inputs.json"
    if not is_complete(spark, metadata_path):
        write_json(spark, inputs, metadata_path)
    elif read_json(spark, metadata_path) != inputs:
        raise InputError(
            f"{run_dir} holds a run on other inputs. Choose a new output folder."
        )


def _find_schema_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    path = table_path(data_dir, name)
    if not exists(spark, path):
        return [f"table {name} is missing"]
    actual_types = dict(spark.read.parquet(path).dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{name} lacks column {field.name}")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
