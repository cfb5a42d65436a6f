"""Class-balanced logistic regression on grouped observations."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit

from panelcast.models.base import double_literal_sql
from panelcast.sources.storage import materialize


def fit_balanced_logistic(
    observations_df: DataFrame, inputs: Sequence[str], trials: Column, successes: Column
) -> Column:
    """Fit a logistic regression and return the success probability as an expression of the input columns.

    Each row represents ``trials`` samples. Features are standardised, both classes get the same total
    weight, and half the squared L2 norm of the coefficients is added to the summed log loss. Rows with
    identical features are pre-aggregated, so the solver's many passes scan a much smaller table. The
    result is null if only one class is present.
    """
    counts_df = observations_df.groupBy(*inputs).agg(
        F.sum(trials).alias("n"), F.sum(successes).alias("hits")
    )
    counts_df = materialize(counts_df, "logistic-cells")
    stats = counts_df.selectExpr(
        "sum(n) AS n",
        "sum(hits) AS hits",
        *(
            f"struct(min(`{x}`) < max(`{x}`), sum(n * `{x}`) / sum(n), sum(n * pow(`{x}`, 2)) / sum(n))"
            for x in inputs
        ),
    ).first()
    num_trials, num_successes, *moments = stats
    if not num_successes or num_successes == num_trials:
        return lit(None).cast("double")

    scaled_exprs = [
        f"(`{name}` - {double_literal_sql(mean)}) / {double_literal_sql((mean_square - mean**2) ** 0.5)}"
        for name, (has_variance, mean, mean_square) in zip(inputs, moments)
        if has_variance and mean_square > mean**2
    ]
    if not scaled_exprs:
        return lit(0.5)

    weighted_df = counts_df.selectExpr(
        f"array({', '.join(scaled_exprs)}) AS inputs",
        f"stack(2, 1D, hits * {double_literal_sql(num_trials / (2 * num_successes))},"
        f" 0D, (n - hits) * {double_literal_sql(num_trials / (2 * (num_trials - num_successes)))}) AS (label, weight)",
    )
    # MLlib averages the loss over the weights, which sum to the number of trials, so scale regParam to match.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_trials,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    model = estimator.fit(
        weighted_df.filter("weight > 0").withColumn(
            "features", array_to_vector("inputs")
        )
    )
    terms = [
        f"{double_literal_sql(c)} * {x}"
        for c, x in zip(model.coefficients.toArray(), scaled_exprs)
    ]
    return 1 / (
        1 + exp(-expr(" + ".join([double_literal_sql(model.intercept), *terms])))
    )
