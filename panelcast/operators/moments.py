"""Single-pass means and cross products of many columns.

Sixty features produce about 2,000 pairs, too many for Spark's aggregate codegen, and MLlib's
correlation does not support pairwise deletion of nulls. Instead, each task multiplies its Arrow
batches as matrices, and Spark merges the partial sums per pair. Correlations, collinearity checks
and linear models are all derived from the result, whose size depends only on the number of columns.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, try_divide, zeroifnull

from panelcast.session import NUMERIC_BATCH_CONF, sql_settings

_PARTIAL_SCHEMA = (
    "subset long, a long, b long, n double, products double, "
    "mean_a double, squares_a double, scale_a double, mean_b double, squares_b double, scale_b double"
)


@dataclass(frozen=True)
class Moments:
    """The row count, means and centred cross products (``scatter``) of rows without nulls."""

    columns: tuple[str, ...]
    count: int
    means: np.ndarray
    scatter: np.ndarray

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of the selected columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(tuple(columns), self.count, self.means[indices], scatter)

    def deviations(self) -> np.ndarray:
        """Return the population standard deviations, which are exactly 0 for constant columns."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1))


def compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column] | None = None
) -> DataFrame:
    """Compute statistics for every ordered pair of columns, over the rows where both are non-null.

    Returns one row per ``subset`` (its index in ``subsets``, which may overlap), ``feature_a``
    and ``feature_b``. Each row has ``row_count``, ``mean_a``, the centred sums ``squares_a``,
    ``squares_b`` and ``products``, and ``correlation``, which is null if either column is constant.
    """
    subsets = subsets or [lit(True)]
    num_columns = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_subset = {}
        for batch in batches:
            values = to_matrix(batch.columns[:num_columns])
            batch_cache = {}
            for subset, in_subset in enumerate(batch.columns[num_columns:]):
                mask = in_subset.to_numpy(zero_copy_only=False)
                if mask.any():
                    running_sums = sums_by_subset.setdefault(
                        subset, _PairSums(values[mask.argmax()])
                    )
                    # Overlapping subsets, such as expanding folds, can usually reuse the same batch sums.
                    cache_key = mask.tobytes(), running_sums.origin.tobytes()
                    if cache_key not in batch_cache:
                        batch_cache[cache_key] = _PairSums(running_sums.origin)
                        batch_cache[cache_key].add(values[mask])
                    running_sums.merge(batch_cache[cache_key])
        for subset, partial_sums in sums_by_subset.items():
            yield partial_sums.to_batch(subset)

    flagged = df.withColumns(
        {
            f"_in_{i}": coalesce(predicate, lit(False))
            for i, predicate in enumerate(subsets)
        }
    )
    projected = flagged.selectExpr(
        *(f"double(`{name}`) AS _value_{i}" for i, name in enumerate(columns)),
        *(f"_in_{i}" for i in range(len(subsets))),
    )
    merged = _merge(projected.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA))
    column_names = lit(list(columns))
    correlation_sql = "try_divide(products, sqrt(squares_a * squares_b))"
    return merged.withColumns(
        {
            "feature_a": get(column_names, col("a").cast("int")),
            "feature_b": get(column_names, col("b").cast("int")),
            "correlation": expr(
                f"if(abs({correlation_sql}) > 1, signum(products), {correlation_sql})"
            ),
        }
    )


def collect_moments(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column] | None = None
) -> list[Moments]:
    """Collect the ``Moments`` of each subset, or of all rows by default. The rows must not contain nulls."""
    with sql_settings(df.sparkSession, NUMERIC_BATCH_CONF):
        pairs = compute_pairwise_moments(df, columns, subsets).toArrow()
    return [
        moments_from_pairs(pairs, columns, subset)
        for subset in range(len(subsets or [None]))
    ]


def moments_from_pairs(pairs: pa.Table, columns: Sequence[str], subset: int) -> Moments:
    """Convert one subset of a collected ``compute_pairwise_moments`` result to ``Moments``."""
    pairs = pairs.filter(pa.array(pairs["subset"].to_numpy() == subset))
    a = pairs["a"].to_numpy()
    b = pairs["b"].to_numpy()
    means = np.zeros(len(columns))
    scatter = np.zeros((len(columns), len(columns)))
    means[a] = pairs["mean_a"].to_numpy()
    scatter[a, b] = pairs["products"].to_numpy()
    return Moments(
        tuple(columns), max(pairs["row_count"].to_pylist(), default=0), means, scatter
    )


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a matrix of shape (rows, columns), with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    ).T


class _PairSums:
    """Running pairwise sums for one task. Values are shifted by the first row for numerical stability."""

    def __init__(self, first_row: np.ndarray):
        self.origin = np.nan_to_num(first_row)
        self.counts, self.sums, self.squares, self.products = np.zeros(
            (4, *2 * first_row.shape)
        )

    def add(self, rows: np.ndarray) -> None:
        null_mask = np.isnan(rows)
        shifted = rows - self.origin
        shifted[null_mask] = 0.0
        self.products += shifted.T @ shifted
        # Columns without nulls all cover the same rows, so they share one validity mask.
        has_null = null_mask.any(axis=0)
        valid_masks = np.column_stack([np.ones(len(rows)), ~null_mask[:, has_null]])
        mask_indices = has_null.cumsum() * has_null
        self.counts += (valid_masks.T @ valid_masks)[np.ix_(mask_indices, mask_indices)]
        self.sums += (shifted.T @ valid_masks)[:, mask_indices]
        self.squares += (np.square(shifted).T @ valid_masks)[:, mask_indices]

    def merge(self, other: "_PairSums") -> None:
        """Add the sums from ``other``, which must have the same origin."""
        self.counts += other.counts
        self.sums += other.sums
        self.squares += other.squares
        self.products += other.products

    def to_batch(self, subset: int) -> pa.RecordBatch:
        shifted_means = self.sums / np.maximum(self.counts, 1)
        column_stats = {
            "mean": self.origin[:, None] + shifted_means,
            "squares": self.squares - shifted_means * self.sums,
            "scale": self.squares,
        }
        a, b = np.indices(self.counts.shape)
        matrices = {
            "subset": np.full_like(a, subset),
            "a": a,
            "b": b,
            "n": self.counts,
            "products": self.products - shifted_means * self.sums.T,
            **{f"{name}_a": matrix for name, matrix in column_stats.items()},
            **{f"{name}_b": matrix.T for name, matrix in column_stats.items()},
        }
        return pa.record_batch(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )


def _merge(partials: DataFrame) -> DataFrame:
    """Merge per-task centred sums, correcting for the difference between each task's mean and the global mean."""
    pair_keys, n = ["subset", "a", "b"], col("n")
    pair_window = Window.partitionBy(pair_keys)

    def mean_delta(side: str) -> Column:
        task_mean = col(f"mean_{side}")
        global_mean = try_divide(
            F.sum(n * task_mean).over(pair_window), F.sum(n).over(pair_window)
        )
        return zeroifnull(task_mean - global_mean)

    def sum_squares(side: str) -> Column:
        # A total this small relative to its inputs is floating-point error in a constant column.
        total = f"sum(squares_{side} + n * drift_{side} * drift_{side})"
        tolerance = f"sum(1e-12 * scale_{side} + 1e-26 * n * mean_{side} * mean_{side})"
        return expr(f"if({total} > {tolerance}, {total}, 0) AS squares_{side}")

    merged = (
        partials.withColumns({f"drift_{side}": mean_delta(side) for side in "ab"})
        .groupBy(pair_keys)
        .agg(
            expr("bigint(sum(n)) AS row_count"),
            expr("try_divide(sum(n * mean_a), sum(n)) AS mean_a"),
            sum_squares("a"),
            sum_squares("b"),
            expr("sum(products + n * drift_a * drift_b) AS products"),
        )
    )
    return merged.withColumn(
        "products", expr("if(squares_a > 0 AND squares_b > 0, products, 0)")
    )
