"""Parsing forecast requests and writing the submission file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.columns import DATE, PREDICTED, STORE, VISITORS
from panelcast.functions.dates import strict_date
from panelcast.functions.text import request_id, split_at_last_underscore
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.tables import SCHEMAS

SUBMISSION_SCHEMA = SCHEMAS["sample_submission"]


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Split each ``id`` into a store and a date, dropping rows whose ID does not end in a valid date."""
    store_id, date_str = split_at_last_underscore(col("id"))
    parsed_df = requests_df.select(
        store_id.alias(STORE), strict_date(date_str).alias(DATE)
    )
    return parsed_df.filter(col(DATE).isNotNull())


def write_submission(forecast_df: DataFrame, path: str) -> DataFrame:
    """Write predictions as CSV with columns ``id`` and ``visitors``, and return a DataFrame that reads it back."""
    submission_df = forecast_df.select(
        request_id(STORE, DATE).alias("id"), col(PREDICTED).alias(VISITORS)
    )
    write_csv(submission_df, path)
    return read_csv(forecast_df.sparkSession, path, SUBMISSION_SCHEMA)
