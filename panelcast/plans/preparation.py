"""The preparation job: transforms raw tables into the interim tables used to build features."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from panelcast.columns import DATE, PARTY_SIZE, STORE, VISITORS
from panelcast.functions.dates import DateRange
from panelcast.functions.statistics import total
from panelcast.operators import bookings
from panelcast.operators.outage import impute_outage_bookings
from panelcast.operators.reshape import stack
from panelcast.plans.inputs import Inputs
from panelcast.session import run_concurrently
from panelcast.sources.storage import is_complete, resolve_output_dir, write_table
from panelcast.sources.tables import RAW_SCHEMAS, validate_tables

__all__ = ["interim_tables_build"]

PREPARATION_INPUTS = [
    *(name for name in RAW_SCHEMAS if name != "date_info"),
    "name_merges",
]


def interim_tables_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outage: DateRange | None = None,
) -> DataFrame:
    """Link the feeds, impute outage bookings, densify visits, and clean and cluster the stores.

    Validates the inputs, writes or overwrites the six interim tables, and returns each table's row
    count, store count, date range and guest total, computed from the written data.
    """
    validate_tables(spark, data_dir, PREPARATION_INPUTS)
    tables = write_interim_tables(
        Inputs(spark, data_dir, outage), resolve_output_dir(spark, output_dir)
    )
    return stack(
        {name: _summary(table) for name, table in tables.items()}, "table_name"
    )


def write_interim_tables(
    inputs: Inputs, output_dir: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Write the interim tables concurrently and return them. ``resume`` reuses the output of completed steps."""
    spark = inputs.spark

    def build_clustered_stores() -> list[DataFrame]:
        stores = inputs.stores_by_market(inputs.markets())
        return [stores.filter(col("feed") == feed) for feed in ("air", "hpg")]

    def run_step(
        names: tuple[str, ...], build: Callable[[], list[DataFrame]]
    ) -> dict[str, DataFrame]:
        paths = [f"{output_dir}/{name}" for name in names]
        if resume and all(is_complete(spark, path) for path in paths):
            return dict(zip(names, map(spark.read.parquet, paths)))
        return dict(zip(names, map(write_table, build(), paths)))

    steps = {
        ("visits",): lambda: [inputs.panel],
        ("air_bookings",): lambda: [
            impute_outage_bookings(
                inputs.primary, inputs.booking_history(), inputs.outage
            )
        ],
        ("hpg_bookings",): lambda: [
            bookings.add_primary_store_id(inputs.secondary, inputs.links)
        ],
        ("requests",): lambda: [inputs.requests],
        ("air_stores", "hpg_stores"): build_clustered_stores,
    }
    step_outputs = run_concurrently(
        spark, [partial(run_step, *step) for step in steps.items()]
    )
    return {name: table for tables in step_outputs for name, table in tables.items()}


def from_interim_tables(inputs: Inputs, tables: dict[str, DataFrame]) -> Inputs:
    """Return inputs backed by the interim tables, with each store's city replaced by its market."""
    return inputs.with_markets_as_cities(
        tables["air_stores"], tables["hpg_stores"]
    ).replacing(
        panel=tables["visits"],
        primary=tables["air_bookings"].filter("source = 'feed'").drop("source"),
        secondary=tables["hpg_bookings"].drop(STORE),
        requests=tables["requests"],
    )


def _summary(table: DataFrame) -> DataFrame:
    columns = table.columns
    store_col = "store_id" if "store_id" in columns else STORE
    date_col = col(DATE) if DATE in columns else lit(None).cast("date")
    measure_cols = [name for name in (VISITORS, PARTY_SIZE) if name in columns]
    return table.agg(
        count("*").alias("row_count"),
        count_distinct(store_col).alias("store_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        (total(measure_cols[0]) if measure_cols else lit(None).cast("long")).alias(
            "guests"
        ),
    )
