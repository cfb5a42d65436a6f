"""Baseline forecast that predicts each store's mean for the weekday."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    max_by,
    try_divide,
    weekday,
)

from panelcast.columns import DATE, PREDICTED, STORE
from panelcast.sources.storage import write_table

WEEKDAY_MEAN_COL = "visitors_dow_mean"


@dataclass(frozen=True)
class WeekdayBaselineModel:
    """Holds one level per store and weekday, in a DataFrame because its size scales with the number of stores."""

    levels: DataFrame
    inputs: tuple[str, ...] = ()

    def transform(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Predict the store's weekday level, falling back to the weekday average over all training rows, then 0."""
        weekday_averages = self.levels.groupBy("_weekday").agg(
            try_divide(F.sum("level_sum"), F.sum("level_count")).alias("_average")
        )
        return (
            df.withColumn("_weekday", weekday(DATE))
            .join(
                self.levels.select(STORE, "_weekday", "_level"),
                [STORE, "_weekday"],
                "left",
            )
            .join(broadcast(weekday_averages), "_weekday", "left")
            .select(
                *df.columns, coalesce("_level", "_average", lit(0.0)).alias(output_col)
            )
        )

    def save(self, path: str) -> None:
        """Save the levels as a table."""
        write_table(self.levels, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeekdayBaselineModel":
        """Load a saved model."""
        return cls(spark.read.parquet(path))


@dataclass(frozen=True)
class WeekdayBaseline:
    """Uses ``mean_column`` from the latest training row of each store and weekday as its level."""

    mean_column: str = WEEKDAY_MEAN_COL

    def fit(self, df: DataFrame) -> WeekdayBaselineModel:
        """Compute the level for each store and weekday. The label column is not used."""
        levels = df.groupBy(STORE, weekday(DATE).alias("_weekday")).agg(
            max_by(self.mean_column, DATE).alias("_level"),
            F.sum(self.mean_column).alias("level_sum"),
            count(self.mean_column).alias("level_count"),
        )
        return WeekdayBaselineModel(levels)
