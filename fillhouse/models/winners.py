"""Predict an outcome's win probability from the first half of its fills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from fillhouse.models.learning import train_test_split, fit_logistic_regression
from fillhouse.operators.history import SlicedWindow, running_count, total
from fillhouse.sources.scratch import materialize
from fillhouse.trades import CHAIN_ORDER, payouts, with_trade_terms

# Aggregates over a token's early fills. `odds` is the price as log odds, and `number` is the fill's row number.
FEATURES = {
    "mean_odds": "avg(odds)",
    "recent_odds": "try_divide(sum(odds * pow(number, 2)), sum(pow(number, 2)) filter (where odds is not null))",
    "last_odds": "max_by(odds, number) filter (where odds is not null)",
    "taker_buying": "sum(if(maker_side = 0, -1, 1)) / (count(*) + 5)",
}


def winner_model(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Predict a `win_probability` for every traded token, training on settled markets in the 'train' split.

    The data is split by market to prevent label leakage between outcomes of the same market.
    """
    ticks = with_trade_terms(fills).select(
        "token_id", *CHAIN_ORDER, "price", "maker_side"
    )
    numbered = SlicedWindow(ticks, ["token_id"], CHAIN_ORDER).measure(
        number=running_count(), fills=total(lit(1))
    )
    features_df = (
        numbered.filter("2 * number <= fills + 1")
        .withColumn(
            "odds",
            expr(
                "if(price > 0 and price <= 1, ln((price + 0.01) / (1.01 - price)), null)"
            ),
        )
        .groupBy("token_id")
        .agg(
            count("*").alias("early_fills"),
            *(expr(f"coalesce({e}, 0) as {n}") for n, e in FEATURES.items()),
        )
    )
    split = when(col("payout").isNull(), "open").otherwise(
        train_test_split("condition_id")
    )
    examples = materialize(
        features_df.join(payouts(tokens), "token_id").withColumns(
            {"split": split, "won": col("payout") == 1}
        )
    )
    probability = fit_logistic_regression(examples, list(FEATURES), "won").alias(
        "win_probability"
    )
    return examples.select(
        "token_id", "condition_id", "early_fills", "split", "won", probability
    )
