"""Gradient-boosted regression trees, stored and applied as MLlib models."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expm1, expr, get, lit, log1p, xxhash64

from panelcast.columns import MODEL_INPUTS, PREDICTED, STORE_DAY, VISITORS
from panelcast.models.base import input_sql
from panelcast.models.tree_growth import (
    Growth,
    Tree,
    bin_rows,
    find_thresholds,
    grow_ensembles,
    lay_out,
)
from panelcast.session import NUMERIC_BATCH_CONF, create_local_df, sql_settings
from panelcast.settings import SEED
from panelcast.sources.storage import (
    read_json,
    new_scratch_dir,
    get_shared_dir,
    write_json,
    write_table,
)

VECTOR_COL = "_vector"
_VALUES_COL = "_values"

# For deterministic repartitioning, the target partition size scales with the row count between these bounds.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000

# As in MLlib, bin edges are computed from a sample of this many rows, or the bin count squared if that is larger.
_BINNING_SAMPLE_ROWS = 10_000

# Checkpoint regularly: every tree MLlib trains lengthens the lineage that each of its jobs has to serialise.
_TREES_PER_CHECKPOINT = 4

_TREE_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble and the names of its input features."""

    inputs: tuple[str, ...]
    ensemble: GBTRegressionModel
    log_target: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column. Predictions may be negative."""
        return self.transform_vectors(
            df.withColumn(VECTOR_COL, feature_vector(self.inputs))
        )

    def transform_vectors(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``predicted`` to the output of ``build_training_vectors`` for this model's inputs."""
        scored_df = self.ensemble.transform(vectors_df).drop(VECTOR_COL)
        return (
            scored_df.withColumn(PREDICTED, expm1(PREDICTED))
            if self.log_target
            else scored_df
        )

    def errors_by_tree(self, vectors_df: DataFrame) -> list[float]:
        """Return the mean squared error after each tree, on the fitted target's scale, in one pass.

        ``vectors_df`` is the output of ``build_training_vectors``.
        """
        label = log1p(VISITORS) if self.log_target else col(VISITORS)
        return self.ensemble.evaluateEachIteration(
            vectors_df.withColumn(self.ensemble.getLabelCol(), label), "squared"
        )

    def first_trees(self, num_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``num_trees`` trees, as if training had stopped there."""
        java_model = self.ensemble._java_obj
        jvm = SparkSession.active()._jvm
        if num_trees >= java_model.getNumTrees():
            return self
        truncated_model = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
        ensemble = (
            GBTRegressionModel(truncated_model)
            .setFeaturesCol(VECTOR_COL)
            .setPredictionCol(PREDICTED)
        )
        return replace(self, ensemble=ensemble)

    def nodes(self) -> DataFrame:
        """Return one row per tree node, read from the saved MLlib model. Leaves have a null ``feature``.

        A row goes to the ``left`` child if its feature is at most the ``threshold``. ``rows``
        counts the node's training rows, and ``value`` is a leaf's contribution to the prediction.
        """
        spark = SparkSession.active()
        path = new_scratch_dir(spark, "trees")
        self.ensemble.write().save(path)
        tree_weight = get(lit(self.ensemble.treeWeights), col("treeID"))
        return (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .select(
                col("treeID").alias("tree"),
                col("id").alias("node"),
                get(lit(list(self.inputs)), col("split.featureIndex")).alias("feature"),
                get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
                col("leftChild").alias("left"),
                col("rightChild").alias("right"),
                col("rawCount").alias("rows"),
                (col("prediction") * tree_weight).alias("value"),
            )
        )

    def save(self, path: str) -> None:
        """Save the ensemble in MLlib's format, with the input names and ``log_target`` as JSON metadata."""
        self.ensemble.write().overwrite().save(f"{path}/ensemble")
        metadata = {"inputs": self.inputs, "log_target": self.log_target}
        write_json(SparkSession.active(), metadata, f"{path}/description.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a saved model."""
        metadata = read_json(spark, f"{path}/description.json")
        return cls(
            tuple(metadata["inputs"]),
            GBTRegressionModel.load(f"{path}/ensemble"),
            metadata["log_target"],
        )


@dataclass(frozen=True)
class BoostedForecaster:
    """Hyperparameters for gradient-boosted trees with squared loss.

    ``row_share`` is the fraction of rows sampled per tree and ``column_share`` the fraction of features sampled
    per split. With ``log_target`` the trees learn ``log(1 + visitors)``, which minimises RMSLE directly.
    The learning rate applies from the second tree on: the ensemble starts from a full-weight tree, not from the mean.
    """

    inputs: tuple[str, ...] = MODEL_INPUTS
    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    row_share: float = 1.0
    column_share: float = 1.0
    log_target: bool = False
    bins: int = 64
    seed: int = SEED

    @property
    def is_sampled(self) -> bool:
        """Whether rows or features are subsampled. If so, sampling and training are delegated to MLlib."""
        return self.row_share != 1 or self.column_share < 1

    def fit(self, df: DataFrame) -> BoostedModel:
        """Fit a model on all rows of ``df``."""
        return self.fit_vectors(build_training_vectors(df, self.inputs))

    def fit_vectors(
        self, df: DataFrame, is_validation: Column | None = None
    ) -> BoostedModel:
        """Fit on the output of ``build_training_vectors`` for these inputs, which can be reused across fits.

        Rows where ``is_validation`` is true are held out for early stopping. Training stops at the
        first tree that increases their squared error, and that tree is discarded.
        """
        if not self.is_sampled:
            return _fit_with_shared_bins([self], df, is_validation)[0]
        get_shared_dir(df.sparkSession)
        regressor = self.regressor(VECTOR_COL)
        df = _repartition_deterministically(df.drop(_VALUES_COL)).checkpoint()
        if self.log_target:
            df = df.withColumn(VISITORS, log1p(VISITORS))
        if is_validation is not None:
            df = df.withColumn("_validates", is_validation)
            regressor.setParams(validationIndicatorCol="_validates", validationTol=0.0)
        return BoostedModel(self.inputs, regressor.fit(df), self.log_target)

    def regressor(self, features_col: str) -> GBTRegressor:
        """Build an MLlib estimator with these hyperparameters for the given vector column."""
        return GBTRegressor(
            featuresCol=features_col,
            labelCol=VISITORS,
            predictionCol=PREDICTED,
            maxIter=self.trees,
            # MLlib fits each tree to twice the residual, so halving the step gives the conventional learning rate.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.column_share >= 1 else repr(self.column_share)
            ),
            maxBins=self.bins,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )


def fit_forecasters(
    forecasters: Sequence[BoostedForecaster],
    vectors_df: DataFrame,
    is_validation: Column | None = None,
) -> list[BoostedModel]:
    """Fit each forecaster as ``fit_vectors`` does. Forecasters that can share bins train in the same Spark jobs."""

    def fit_group(group: list[BoostedForecaster]) -> list[BoostedModel]:
        fit_args = (
            (vectors_df,) if is_validation is None else (vectors_df, is_validation)
        )
        return (
            _fit_with_shared_bins(group, *fit_args)
            if len(group) > 1
            else [group[0].fit_vectors(*fit_args)]
        )

    groups, models = defaultdict(list), {}
    for config in forecasters:
        groups[
            (
                config
                if config.is_sampled
                else (config.bins, config.seed, config.log_target)
            )
        ].append(config)
    for group in groups.values():
        models.update(zip(group, fit_group(group)))
    return [models[config] for config in forecasters]


def feature_vector(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an MLlib vector."""
    return array_to_vector(_feature_array(inputs))


def build_training_vectors(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return feature vectors, labels and store-day keys.

    Fitting scans the result several times, so materialise ``df`` first if it is expensive to compute.
    """
    row_count = df.count()
    if not row_count:
        raise ValueError("There are no training rows.")
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _MIN_ROWS_PER_TASK), row_count / _MAX_ROWS_PER_TASK)
    )
    vector_col = feature_vector(inputs).alias(
        VECTOR_COL, metadata={"partitions": num_partitions}
    )
    return df.select(
        vector_col, _feature_array(inputs).alias(_VALUES_COL), VISITORS, *STORE_DAY
    )


def _feature_array(inputs: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(input_sql, inputs))})")


def _repartition_deterministically(vectors_df: DataFrame) -> DataFrame:
    """Repartition and sort by store-day so that the trees are identical for any number of cores.

    Sampling depends on partitioning and row order, so both must be determined by the data alone.
    """
    num_partitions = vectors_df.schema[VECTOR_COL].metadata["partitions"]
    return vectors_df.repartition(num_partitions, *STORE_DAY).sortWithinPartitions(
        STORE_DAY
    )


def _fit_with_shared_bins(
    forecasters: Sequence[BoostedForecaster],
    df: DataFrame,
    is_validation: Column | None = None,
) -> list[BoostedModel]:
    """Fit forecasters that have the same ``bins``, ``seed`` and ``log_target``, binning the data once."""
    spark = df.sparkSession
    shared_config = forecasters[0]
    growth_params = [
        Growth(f.trees, f.learning_rate, f.max_depth, f.min_leaf_rows)
        for f in forecasters
    ]
    for params in growth_params:
        if (
            min(params.trees, params.min_leaf_rows) < 1
            or params.max_depth < 0
            or not 0 < params.learning_rate <= 2
        ):
            raise ValueError(f"No trees can be grown with {params}.")
    held_out = lit(False) if is_validation is None else is_validation
    train_df = df.filter(~held_out)
    if not (row_count := train_df.count()):
        raise ValueError("There are no training rows.")

    label = (
        log1p(VISITORS) if shared_config.log_target else col(VISITORS).cast("double")
    )
    with sql_settings(spark, NUMERIC_BATCH_CONF):
        thresholds = _compute_bin_edges(train_df, row_count, shared_config)
        blocks = bin_rows(
            df.select(_VALUES_COL, label.alias(VISITORS), held_out.alias("held_out")),
            row_count,
            thresholds,
        )
    ensembles = grow_ensembles(
        blocks, lay_out(thresholds), growth_params, stop_early=is_validation is not None
    )
    return [
        _build_boosted_model(spark, config, trees, thresholds)
        for config, trees in zip(forecasters, ensembles)
    ]


def _compute_bin_edges(
    df: DataFrame, row_count: int, forecaster: BoostedForecaster
) -> list[np.ndarray]:
    """Compute each feature's bin edges from the exact rows MLlib would sample, shuffling only keys to find them."""
    spark = df.sparkSession
    fraction = min(max(forecaster.bins**2, _BINNING_SAMPLE_ROWS) / row_count, 1.0)
    if fraction < 1:
        df = df.withColumn("_key", xxhash64(*STORE_DAY))
        keys_jdf = _repartition_deterministically(df).select("_key")._jdf
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            forecaster.seed
        ).nextInt()
        sampled_jdf = spark._jsparkSession.createDataFrame(
            keys_jdf.javaRDD().sample(False, fraction, seed), keys_jdf.schema()
        )
        df = df.join(
            broadcast(DataFrame(sampled_jdf, spark)), "_key", "left_semi"
        ).dropDuplicates(["_key"])
    values = df.select(_VALUES_COL).toArrow()[0].combine_chunks().flatten().to_numpy()
    columns = values.reshape(-1, len(forecaster.inputs)).T
    return [
        find_thresholds(column, fraction * row_count, min(forecaster.bins, row_count))
        for column in columns
    ]


def _build_boosted_model(
    spark: SparkSession,
    forecaster: BoostedForecaster,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> BoostedModel:
    """Write the trained trees in MLlib's persistence format and load them as a model.

    In that format, every tree after the first predicts twice the residual.
    """

    def build_metadata(class_name: str, **param_map) -> dict:
        header = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        params = {
            "paramMap": {"impurity": "variance", **param_map},
            "defaultParamMap": {},
        }
        return {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            **header,
            **params,
        }

    path = new_scratch_dir(spark, "ensemble")
    regressor = forecaster.regressor(VECTOR_COL)
    param_map = {
        param.name: regressor.getOrDefault(param)
        for param in regressor.params
        if regressor.isSet(param)
    }
    dimensions = {"numFeatures": len(forecaster.inputs), "numTrees": len(trees)}
    write_json(
        spark,
        build_metadata("GBTRegressionModel", **param_map) | dimensions,
        f"{path}/metadata",
    )

    nodes, weights = [], []
    for tree_id, tree in enumerate(trees):
        scale = 2 if tree_id else 1
        nodes += [
            (tree_id, node) for node in _serialize_tree_nodes(tree, scale, thresholds)
        ]
        weights.append(
            (
                tree_id,
                json.dumps(build_metadata("DecisionTreeRegressionModel")),
                tree.rate / scale,
            )
        )
    tables = {
        "data": (nodes, _TREE_NODE_SCHEMA),
        "treesMetadata": (weights, "treeID int, metadata string, weights double"),
    }
    for name, table in tables.items():
        write_table(create_local_df(spark, *table).coalesce(1), f"{path}/{name}")
    return BoostedModel(
        forecaster.inputs, GBTRegressionModel.load(path), forecaster.log_target
    )


def _serialize_tree_nodes(
    tree: Tree, scale: int, thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield an MLlib ``nodeData`` tuple per node. Variances are left as NaN because split selection doesn't use them."""
    split_indices = {
        node_id: split_index for split_index, (node_id, _, _) in enumerate(tree.splits)
    }
    for node_id, (count, total) in enumerate(np.array(tree.totals).tolist()):
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if (split_index := split_indices.get(node_id)) is not None:
            _, feature_index, bin_index = tree.splits[split_index]
            split = feature_index, [float(thresholds[feature_index][bin_index])], -1
            split_fields = (
                scale**2 * tree.gains[split_index] / count,
                2 * split_index + 1,
                2 * split_index + 2,
                split,
            )
        yield node_id, scale * total / count, math.nan, [
            count,
            scale * total,
            math.nan,
        ], int(count), *split_fields
