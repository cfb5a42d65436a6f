"""Store catalogue jobs: cleaning, cross-feed linking, and clustering cities into markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from panelcast.columns import CITY, GENRE, HPG_STORE, STORE
from panelcast.operators import clustering
from panelcast.operators.nearest import COORDINATE_COLUMNS
from panelcast.operators.reshape import (
    GROUP_KEY,
    select_top_and_bottom,
    explode_by_dimension,
)
from panelcast.plans.inputs import Inputs
from panelcast.settings import NUM_MARKETS
from panelcast.sources.storage import materialize, resolve_output_dir, write_table

__all__ = [
    "store_catalogue_clean",
    "city_clusters",
    "cluster_elbow",
    "link_coverage",
    "category_frequencies",
]


def store_catalogue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both catalogues: parse city and region from the area, normalise names, and impute missing cities.

    Normalisation applies to primary genres and secondary cities. A secondary store's missing city is
    filled from the nearest secondary store that has one, which is recorded in ``filled_from``.
    """
    stores = Inputs(spark, data_dir).stores()
    return stores.select(
        "feed", "store_id", "genre", "city_region", CITY, "filled_from"
    )


def city_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: int = NUM_MARKETS,
) -> DataFrame:
    """Cluster each catalogue's cities into markets by location, naming each market after its largest city.

    Writes both catalogues with each store's market to ``stores``, and returns the cities.
    """
    inputs = Inputs(spark, data_dir)
    cities = inputs.markets(markets)
    path = f"{resolve_output_dir(spark, output_dir)}/stores"
    write_table(inputs.stores_by_market(cities), path, partition_by=["feed"])
    return cities.select(
        "feed", CITY, "store_count", *COORDINATE_COLUMNS, "x", "cluster_city"
    )


def cluster_elbow(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Compute the clustering inertia for each k, to choose the number of markets by the elbow method."""
    points = clustering.build_city_points(Inputs(spark, data_dir).stores())
    return clustering.compute_cluster_inertia(clustering.cluster_points(points, ks))


def link_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of primary stores also in the secondary catalogue, by genre and by city.

    Writes the matched stores, with both feeds' attributes, to ``paired_stores``. The percentage is
    null for groups with no matches.
    """
    inputs = Inputs(spark, data_dir)

    def load_store_info(feed: str) -> DataFrame:
        renames = {name: f"{feed}_{name}" for name in COORDINATE_COLUMNS}
        return inputs.table(f"{feed}_store_info").withColumnsRenamed(renames)

    stores = inputs.store_attributes()
    paired = stores.join(load_store_info("air").drop(GENRE), STORE).join(
        inputs.links, STORE
    )
    path = f"{resolve_output_dir(spark, output_dir)}/paired_stores"
    paired = write_table(paired.join(load_store_info("hpg"), HPG_STORE), path)

    stores_with_links = stores.join(paired.select(STORE, HPG_STORE), STORE, "left")
    counts = (
        explode_by_dimension(
            stores_with_links, {"genre": col(GENRE), "city": col(CITY)}
        )
        .groupBy(GROUP_KEY)
        .agg(
            F.count("*").alias("store_count"), F.count(HPG_STORE).alias("paired_count")
        )
    )
    return counts.withColumn(
        "paired_pct", expr("100 * nullif(paired_count, 0) / store_count")
    )


def category_frequencies(
    spark: SparkSession, data_dir: str, count: int = 10, rare_at_most: int = 5
) -> DataFrame:
    """List each catalogue's most and least common cities, regions and genres, and count the rare values."""
    dimensions = {name: col(name) for name in (CITY, "city_region", "genre")}
    categories = explode_by_dimension(Inputs(spark, data_dir).stores(), dimensions)
    frequencies = categories.groupBy("feed", *GROUP_KEY).agg(
        F.count("*").alias("store_count")
    )
    frequencies = materialize(frequencies, "category-sizes")

    group_cols = ["feed", "dimension"]
    is_rare = col("store_count") <= rare_at_most
    rare_counts = frequencies.groupBy(group_cols).agg(
        count_if(is_rare).alias("rare_values")
    )
    ranked = select_top_and_bottom(
        frequencies, group_cols, "store_count", ("most", "least"), count
    ).join(rare_counts, group_cols)
    return ranked.select(
        *group_cols, "direction", "place", "group_name", "store_count", "rare_values"
    )
