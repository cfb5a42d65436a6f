"""Store catalogue cleaning. Strings are compared exactly, without trimming or case folding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from panelcast.columns import CITY
from panelcast.functions.text import leading_words
from panelcast.operators.joins import join_lookup
from panelcast.operators.nearest import COORDINATE_COLUMNS, find_nearest_sites
from panelcast.settings import UNKNOWN_CITY
from panelcast.sources.storage import materialize


def standardize_stores(catalogue: DataFrame, feed: str) -> DataFrame:
    """Map a feed's catalogue to the common schema, parsing city and region from the area name."""
    area_col = f"{feed}_area_name"
    return catalogue.select(
        col(f"{feed}_store_id").alias("store_id"),
        col(f"{feed}_genre_name").alias("genre"),
        leading_words(area_col, 2).alias("city_region"),
        leading_words(area_col, 1).alias(CITY),
        *COORDINATE_COLUMNS,
    )


def apply_name_mappings(
    stores: DataFrame, mappings: DataFrame, column: str
) -> DataFrame:
    """Replace exact matches in ``column`` using the mappings with that ``name_kind``. Mappings are not chained."""
    replacements = mappings.filter(col("name_kind") == column).select(
        col("old_name").alias(column), "new_name"
    )
    joined_df = join_lookup(stores, replacements, [column])
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        stores.columns
    )


def fill_city_from_nearest(
    stores: DataFrame, unknown_city: str = UNKNOWN_CITY
) -> DataFrame:
    """Impute missing cities from the nearest store with a known city, recording its id in ``filled_from``.

    Ties are broken by the smallest store id. The city stays null if the store has no coordinates.
    """
    stores = stores.withColumn(CITY, nullif(col(CITY), lit(unknown_city)))
    known_city_df = stores.filter(col(CITY).isNotNull())
    missing_city_df = stores.filter(col(CITY).isNull()).drop(CITY)

    source_store = struct(col("store_id").alias("filled_from"), CITY)
    nearest_df = find_nearest_sites(
        missing_city_df, known_city_df.withColumn("site", source_store)
    )
    city_lookup = materialize(
        nearest_df.select(*COORDINATE_COLUMNS, "site.*"), "nearest-stores"
    )
    imputed_df = join_lookup(missing_city_df, city_lookup, COORDINATE_COLUMNS)
    return known_city_df.unionByName(imputed_df, allowMissingColumns=True)
