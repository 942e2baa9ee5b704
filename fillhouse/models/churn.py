"""Trader churn prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from fillhouse.functions.clock import DAY
from fillhouse.models.learning import train_test_split, fit_logistic_regression
from fillhouse.sources.scratch import materialize
from fillhouse.trades import explode_legs, timestamped_fills, with_trade_terms

# Aggregates over an address's legs. `days_ago` counts back from the cutoff, and is null after it.
FEATURES = {
    "activity": "ln(1 + count(days_ago))",
    "last_week": "ln(1 + count_if(days_ago < 7))",
    "last_three_weeks": "ln(1 + count_if(days_ago < 21))",
    "absence": "ln(1 + min(days_ago))",
    "age": "ln(1 + max(days_ago))",
    "missed_trades": "ln(1 + min(days_ago) * count(days_ago) / (7 + max(days_ago) - min(days_ago)))",
    "making": "avg(if(is_maker, 1, 0)) filter (where days_ago is not null)",
}


def trader_churn_model(fills: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return the predicted churn probability and observed churn label for each address.

    An address has churned if it did not trade in the store's last `horizon_days` days. Features use only fills up to
    the cutoff at the start of that period.
    """
    cutoff = lit(fills.agg(F.max("block_timestamp")).first()[0]) - horizon_days * DAY
    timestamp = col("block_timestamp")
    examples = materialize(
        explode_legs(with_trade_terms(timestamped_fills(fills)))
        .withColumn("days_ago", when(timestamp <= cutoff, (cutoff - timestamp) / DAY))
        .groupBy("address")
        .agg(
            count("days_ago").alias("past_legs"),
            (F.max(timestamp) <= cutoff).alias("churned"),
            *(expr(expression).alias(name) for name, expression in FEATURES.items()),
        )
        .filter("past_legs > 0")
        .withColumn("split", train_test_split("address"))
    )
    probability = fit_logistic_regression(examples, list(FEATURES), "churned").alias(
        "churn_probability"
    )
    return examples.select("address", "past_legs", "split", "churned", probability)
