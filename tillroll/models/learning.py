"""Fit generalized linear models with Spark ML and return predictions as column expressions.

Both model types adjust a baseline that the caller derives from the data. Pseudo-observations that
agree with the baseline shrink every coefficient towards zero, so the same model works for any
training set size and departs from the baseline only as far as the data supports. Fitting is
deterministic and takes only a few passes over the data. Features must not be null.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit

log = logging.getLogger("tillroll")


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column, baseline: Column
) -> Column:
    """Predict a boolean label's probability by logistic regression, offset by a baseline's logit."""
    bounded = 0.001 + 0.998 * baseline
    offset = F.log(bounded / (1 - bounded))
    return 1 / (
        1 + exp(-_fit_glm(examples, features, "binomial", label, offset, lit(1.0), 1.0))
    )


def fit_amount(
    examples: DataFrame,
    features: Sequence[Column],
    amount: Column,
    baseline: Column,
    caution: float = 1.0,
) -> Column:
    """Predict a non-negative amount as the baseline times a linear function of the features.

    Examples are weighted by their baseline, so that the fitted amounts sum to the actual total.
    `caution` is the regularization strength, in pseudo-observations per coefficient.
    """
    train_df = examples.where(baseline > 0)
    ratio = amount / baseline
    multiplier = _fit_glm(
        train_df, features, "gaussian", ratio, lit(1.0), baseline, caution
    )
    return baseline * greatest(multiplier, lit(0.0))


def _fit_glm(
    examples: DataFrame,
    features: Sequence[Column],
    family: str,
    label: Column,
    offset: Column,
    weight: Column,
    caution: float,
) -> Column:
    """Fit a GLM and return its linear predictor, including the offset."""
    features = [lit(1.0), *(feature.cast("double") for feature in features)]
    train_df = examples.select(
        array(*features).alias("features"),
        label.cast("double").alias("label"),
        offset.alias("offset"),
        weight.cast("double").alias("weight"),
    )
    (mean_weight,) = train_df.agg(avg("weight")).first()
    if mean_weight is None:
        log.warning(
            "there are no examples to learn from; the estimates are the plain baseline"
        )
        return offset

    # Each pseudo-observation has one-hot features and the label that a zero coefficient predicts.
    prior_df = examples.sparkSession.range(len(features), numPartitions=1).select(
        array(*((col("id") == i).cast("double") for i in range(len(features)))),
        lit(0.5 if family == "binomial" else 0.0),
        lit(0.0),
        lit(caution * mean_weight),
    )
    estimator = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        offsetCol="offset",
        fitIntercept=False,
        tol=1e-3,
    )
    model = estimator.fit(
        train_df.union(prior_df).withColumn("features", array_to_vector("features"))
    )
    return sum(
        (f * float(coef) for f, coef in zip(features, model.coefficients)), offset
    )
