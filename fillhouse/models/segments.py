"""Trader segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, count_if, expr, lit

from fillhouse.functions.amounts import sum_from_base_units
from fillhouse.models.learning import warn_if_not_converged
from fillhouse.sources.scratch import materialize
from fillhouse.trades import explode_legs, with_trade_terms

FEATURES = ("ln(1 + legs)", "ln(1 + volume_usd)", "ln(1 + tokens)", "maker_share")


def trader_segments(
    fills: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each address's leg count, volume, distinct token count and maker share, with its assigned `segment`."""
    profiles = materialize(
        explode_legs(with_trade_terms(fills))
        .groupBy("address")
        .agg(
            count("*").alias("legs"),
            sum_from_base_units("usd_units").alias("volume_usd"),
            count_distinct("token_id").alias("tokens"),
            (count_if("is_maker") / count("*")).alias("maker_share"),
        )
    )
    feature_stats = profiles.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    scaled_features = [
        (expr(f) - mean) / stddev
        for f, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    warn_if_not_converged(model.summary.numIter, model.getMaxIter(), "k-means")
    return model.transform(features_df).drop("features")
