"""Logistic regression with a single pass over the training data.

For fitting, features are rounded to steps of 0.2 and rows are counted per grid cell and label. The features are signs
and log odds, whose range grows only logarithmically with the data, so the aggregated table stays small. Its counts
are exact, so the fit is deterministic. Predictions use the unrounded features.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log, rint

from barwright.scale.scratch import materialize

_GRID_STEP = 0.2

# L2 regularisation strength: the weight, in training rows, of the prior that all coefficients are 0.
_PRIOR_ROWS = 1.0


def _round_to_grid(value: Column) -> Column:
    return rint(value.cast("double") / _GRID_STEP) * _GRID_STEP


def log_odds(
    successes: Column, trials: Column, prior_rate: Column | float, prior_trials: float
) -> Column:
    """Return the log odds of an observed rate, smoothed towards `prior_rate` by `prior_trials` pseudo-observations."""
    return log(
        (successes + prior_trials * prior_rate)
        / (trials - successes + prior_trials * (1 - prior_rate))
    )


def fit_probability(
    train_df: DataFrame, label: str, features: Mapping[str, Column]
) -> Column:
    """Fit the boolean `label` on non-null `features` and return a column expression for its predicted probability."""
    binned_features = [
        _round_to_grid(value).alias(name) for name, value in features.items()
    ]
    cells = train_df.groupBy(
        col(label).cast("double").alias("label"), *binned_features
    ).agg(count("*").alias("n_rows"))
    cells = materialize(cells.orderBy(*cells.columns))
    n_rows, n_positive = cells.agg(
        F.sum("n_rows"), F.sum(col("n_rows") * col("label"))
    ).first()
    if not n_positive or n_positive == n_rows:
        return lit(n_positive / n_rows if n_rows else 0.5)

    estimator = LogisticRegression(
        weightCol="n_rows",
        regParam=_PRIOR_ROWS / n_rows,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(
        cells.withColumn("features", array_to_vector(array(*features)))
    )
    terms = zip(model.coefficients, features.values(), strict=True)
    logit = sum(
        (float(weight) * value.cast("double") for weight, value in terms),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))
