"""Log feed lateness and redelivery metrics, used to choose a safe reorg buffer behind the chain head."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by

from fillhouse.functions.hexwords import to_unprefixed_hex
from fillhouse.ingest.blocks import REORG_BUFFER
from fillhouse.operators.history import SlicedWindow, running_max
from fillhouse.sources.scratch import materialize


def feed_lateness_daily(logs: DataFrame, reorg_buffer: int = REORG_BUFFER) -> DataFrame:
    """Count total, late, beyond-buffer, redelivered and removed logs by date received.

    A log's lag is the number of blocks between it and the highest block delivered as of its arrival.
    """
    deliveries = materialize(
        logs.select(
            "arrival_seq",
            "block_number",
            to_unprefixed_hex("transaction_hash").alias("transaction_hash"),
            "log_index",
            "removed",
            col("received_at").cast("date").alias("day"),
        ).distinct()
    )
    lag = col("frontier") - col("block_number")
    daily_stats = (
        SlicedWindow(deliveries, [], ["arrival_seq"])
        .measure(frontier=running_max("block_number"))
        .groupBy("day")
        .agg(
            count("*").alias("logs"),
            count_if(lag > 0).alias("late"),
            count_if(lag > reorg_buffer).alias("beyond_buffer"),
            count_if("removed").alias("removals"),
            F.max(lag).alias("max_lag"),
        )
    )
    # Every log after the first for its key is a redelivery, so only first deliveries need counting.
    first_delivery_counts = (
        deliveries.groupBy("transaction_hash", "log_index")
        .agg(min_by("day", "arrival_seq").alias("day"))
        .groupBy("day")
        .agg(count("*").alias("firsts"))
    )
    redelivered = (col("logs") - coalesce("firsts", lit(0))).alias("redelivered")
    return daily_stats.join(first_delivery_counts, "day", "left").select(
        "day", "logs", "late", "beyond_buffer", redelivered, "removals", "max_lag"
    )
