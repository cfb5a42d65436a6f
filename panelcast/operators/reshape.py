"""Reshaping helpers for computing several groupings in a single pass over a table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    row_number,
    struct,
    when,
)

ALL = "all"
GROUP_KEY = ["dimension", "group_name"]


def stack(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source name in ``label_col``."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def explode_by_dimension(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per dimension, with its value in ``group_name``. Null groups are dropped."""
    groups = [
        struct(lit(name).alias("dimension"), value.alias("group_name"))
        for name, value in dimensions.items()
    ]
    return df.select(inline(array(*groups)), "*").filter(col("group_name").isNotNull())


def explode_by_period(df: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per matching ``period``. Periods may overlap."""
    labels = array(*(when(condition, name) for name, condition in periods.items()))
    return df.withColumn("period", explode(labels)).filter(col("period").isNotNull())


def add_overall_group(df: DataFrame, group_col: str, label: Column) -> DataFrame:
    """Emit each row twice, with ``group_col`` set to its own ``label`` and to ``all``.

    A placeholder row of nulls ensures that the ``all`` group exists even for empty input, so
    aggregate the result with functions that ignore nulls.
    """
    exploded_df = df.withColumn(
        group_col, explode(array(label.cast("string"), lit(ALL)))
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(ALL).alias(group_col)
    )
    return exploded_df.unionByName(placeholder_df, allowMissingColumns=True)


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: the ``keep`` columns, a feature ``position`` and a double ``value``.

    Grouping by position is far cheaper than by name. Use ``restore_feature_names`` to map it back.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in features)
    return df.selectExpr(*keep, f"posexplode(array({values_sql})) AS (position, value)")


def restore_feature_names(
    df: DataFrame, features: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace the ``position`` from ``unpivot_features`` with the feature name, as the first column."""
    return df.select(
        get(lit(list(features)), col("position")).alias(output_col), "*"
    ).drop("position")


def select_top_and_bottom(
    df: DataFrame,
    partition_keys: Sequence[str],
    measure: str,
    direction_labels: tuple[str, str],
    n: int,
) -> DataFrame:
    """Select the top and bottom ``n`` groups by ``measure``, with their rank in ``place``.

    ``direction_labels`` names the top and bottom lists. Both break ties by ascending ``group_name``.
    Spark applies the limit in every task before the shuffle, so no task ranks all groups.
    """

    def select_top_n(sort_order: Column) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(sort_order, "group_name")
        return df.withColumn("place", row_number().over(window)).filter(
            col("place") <= n
        )

    top_label, bottom_label = direction_labels
    return stack(
        {
            top_label: select_top_n(desc(measure)),
            bottom_label: select_top_n(asc(measure)),
        },
        "direction",
    )


def rank_features(scores: DataFrame, score: Column) -> DataFrame:
    """Add a ``place`` rank to a table with one row per feature, by descending score (nulls last), then name."""
    window = Window.orderBy(score.desc_nulls_last(), "feature")
    return scores.withColumn("place", row_number().over(window))
