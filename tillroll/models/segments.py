"""Member segmentation by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tillroll.operators.days import last_purchase_date
from tillroll.operators.selection import filter_purchases
from tillroll.sources.scratch import materialize


def member_segments(ledger: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster members by recency, frequency, monetary value and share of discounted purchases.

    Long-tailed features are log-transformed so that shared cards don't form their own segment.
    The features are then standardised and clustered with k-means.
    """
    members = materialize(
        filter_purchases(ledger)
        .groupBy("member")
        .agg(
            count_distinct("date").alias("visits"),
            (F.sum("value").cast("double") / count("*")).alias("mean_value"),
            (count_if(F.col("discount") > 0) / count("*")).alias("discount_share"),
            F.max("date").alias("last_visit"),
        )
        .withColumn("recency_days", datediff(last_purchase_date(ledger), "last_visit"))
        .drop("last_visit")
    )
    features = _standardised_features(members)
    if not features:
        return members.withColumn("segment", lit(0))
    features_df = members.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=segments, seed=seed, predictionCol="segment", tol=1e-2).fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _standardised_features(members: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    features = [
        log("visits"),
        log1p(greatest("mean_value", lit(0.0))),
        F.col("discount_share"),
        log1p("recency_days"),
    ]
    moments = members.agg(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, moments)
        if stddev
    ]
