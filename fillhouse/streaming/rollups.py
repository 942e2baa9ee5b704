"""Incrementally maintained tables over the store's fills, which may arrive out of order, arbitrarily late, or be retracted.

Each call processes the commits since the previous call and returns the whole table. New fills are merged into
the affected rows. Rows that included a retracted fill are recomputed from the stored fills.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from fillhouse.analytics.positions import POSITION_KEY
from fillhouse.analytics.volume import total_days
from fillhouse.functions.clock import DAY, HOUR, period_start
from fillhouse.operators.joins import bloom_prefilter, skew_join
from fillhouse.operators.rows import in_range_of
from fillhouse.session import run_concurrently
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS, Table
from fillhouse.streaming import views
from fillhouse.streaming.following import FillChanges, follow_fills
from fillhouse.streaming.live import IncrementalAggregate
from fillhouse.streaming.views import (
    CANDLES,
    DAILY_VOLUME,
    POSITIONS,
    SESSIONS,
    TOKEN_DAYS,
)
from fillhouse.trades import (
    CHAIN_ORDER,
    explode_legs,
    timestamped_fills,
    trades,
    with_trade_terms,
)

# An inactivity gap longer than this ends a taker's session.
SESSION_GAP_SECONDS = 1_800


def append_trades(store: Store) -> DataFrame:
    """Enrich new fills with the store's current metadata and append them to the streamed trades table."""

    def enrich(fills: DataFrame) -> DataFrame:
        return trades(fills, store.read(TOKENS), store.read(MARKETS))

    with follow_fills(store, views.STREAMED_TRADES.name, enrich) as changes:
        _update_per_fill_table(changes, views.STREAMED_TRADES, changes.arrived)
    return views.streamed_trades(store)


def update_candles(store: Store) -> DataFrame:
    """Update hourly candles per token. Fills without a timestamp are quarantined; see `views.untimed_fills`."""
    aggregate = IncrementalAggregate(
        CANDLES.key,
        dict(
            first_tick=F.min,
            last_tick=F.max,
            high=F.max,
            low=F.min,
            share_units=F.sum,
            usd_units=F.sum,
        ),
        where="hour_start is not null and share_units > 0",
    )

    def to_ticks(fills: DataFrame) -> DataFrame:
        tick = struct(*CHAIN_ORDER, "price")
        price = col("price")
        derived_cols = dict(
            hour_start=period_start(HOUR),
            first_tick=tick,
            last_tick=tick,
            high=price,
            low=price,
        )
        untimed = when(isnull("block_timestamp"), struct(*FILLS.columns)).alias(
            "untimed"
        )
        return (
            with_trade_terms(fills)
            .withColumns(derived_cols)
            .select(*aggregate.columns, untimed)
        )

    with follow_fills(store, CANDLES.name, to_ticks) as changes:
        untimed_fills = changes.arrived.filter("untimed is not null").select(
            "untimed.*"
        )
        run_concurrently(
            store.spark,
            lambda: _merge_aggregates(changes, CANDLES, aggregate, "hour_start", HOUR),
            lambda: _update_per_fill_table(changes, views.UNTIMED_FILLS, untimed_fills),
        )
    return views.hourly_candles(store)


def update_daily_volume(store: Store) -> DataFrame:
    """Update daily fill counts, USD volume and active tokens. One row per (day, token) keeps the token count exact."""
    aggregate = IncrementalAggregate(TOKEN_DAYS.key, dict(fills=F.sum, usd_units=F.sum))

    def to_token_days(fills: DataFrame) -> DataFrame:
        derived_cols = dict(day_start=period_start(DAY), fills=lit(1))
        return (
            with_trade_terms(timestamped_fills(fills))
            .withColumns(derived_cols)
            .select(aggregate.columns)
        )

    with follow_fills(store, DAILY_VOLUME.name, to_token_days) as changes:
        _merge_aggregates(changes, TOKEN_DAYS, aggregate, "day_start", DAY)
        changed_rows = (
            changes.arrived
            if changes.withdrawn is None
            else changes.arrived.union(to_token_days(changes.withdrawn))
        )
        token_days_in_range = changes.transaction.read(TOKEN_DAYS).filter(
            in_range_of(changed_rows, "day_start")
        )
        affected_token_days = skew_join(
            token_days_in_range,
            changed_rows.select("day_start").distinct(),
            "day_start",
            "left_semi",
        )
        stale_days = (
            None
            if changes.withdrawn is None
            else total_days(to_token_days(changes.withdrawn))
        )
        changes.transaction.upsert(
            DAILY_VOLUME, total_days(affected_token_days), also_delete=stale_days
        )
    return views.daily_volume(store)


def update_positions(store: Store) -> DataFrame:
    """Update net shares and net USD per address and token."""
    aggregate = IncrementalAggregate(
        POSITION_KEY,
        dict(
            legs=F.sum,
            signed_share_units=F.sum,
            signed_usd_units=F.sum,
            last_block=F.max,
        ),
    )

    def to_position_deltas(fills: DataFrame) -> DataFrame:
        derived_cols = dict(legs=lit(1), last_block=col("block_number"))
        return (
            explode_legs(with_trade_terms(fills))
            .withColumns(derived_cols)
            .select(aggregate.columns)
        )

    with follow_fills(store, POSITIONS.name, to_position_deltas) as changes:
        _merge_aggregates(changes, POSITIONS, aggregate, "token_id")
    return views.positions(store)


def update_sessions(store: Store) -> DataFrame:
    """Update each taker's trading sessions. A late fill may extend or merge sessions, and a retraction may split one.

    Fills are pre-aggregated into tumbling windows as long as the session gap, since a taker's fills in one window
    always share a session. This limits even the most active taker to one row per window.
    """
    aggregate = IncrementalAggregate(
        ("taker", "period"),
        dict(first_second=F.min, last_second=F.max, fills=F.sum, usd_units=F.sum),
    )

    def to_session_events(fills: DataFrame) -> DataFrame:
        timestamp = col("block_timestamp")
        derived_cols = dict(
            period=period_start(SESSION_GAP_SECONDS),
            first_second=timestamp,
            last_second=timestamp,
            fills=lit(1),
        )
        return (
            with_trade_terms(timestamped_fills(fills))
            .withColumns(derived_cols)
            .select(aggregate.columns)
        )

    with follow_fills(store, SESSIONS.name, to_session_events) as changes:
        transaction, events = changes.transaction, changes.arrived
        if changes.withdrawn is not None:
            stale_takers = changes.withdrawn.select("taker").distinct()
            transaction.delete(
                SESSIONS, _filter_by_keys(transaction.read(SESSIONS), stale_takers)
            )
            events = events.join(stale_takers, "taker", "left_anti").union(
                to_session_events(
                    _filter_by_keys(transaction.read(FILLS), stale_takers)
                )
            )
        new_intervals = materialize(aggregate.of(events).drop("period"))
        taker_bounds = new_intervals.groupBy("taker").agg(
            (F.min("first_second") - SESSION_GAP_SECONDS).alias("since"),
            (F.max("last_second") + SESSION_GAP_SECONDS).alias("until"),
        )
        since, until = taker_bounds.agg(F.min("since"), F.max("until")).first()
        range_filter = (col("last_second") >= lit(since)) & (
            col("first_second") <= lit(until)
        )
        stored_sessions = transaction.read(SESSIONS).filter(range_filter)
        candidate_sessions = stored_sessions.join(taker_bounds, "taker").filter(
            "last_second >= since and first_second <= until"
        )
        intervals = candidate_sessions.select(SESSIONS.columns).unionByName(
            new_intervals
        )
        transaction.upsert(
            SESSIONS,
            aggregate.of(_assign_session_ids(intervals)),
            also_delete=candidate_sessions,
            within=range_filter,
        )
        release(new_intervals)
    return views.taker_sessions(store)


def _update_per_fill_table(
    changes: FillChanges, table: Table, new_rows: DataFrame
) -> None:
    """Delete retracted fills from a table with one row per fill, then append `new_rows`."""
    if changes.withdrawn is not None:
        changes.transaction.delete(
            table,
            changes.withdrawn,
            within=in_range_of(changes.withdrawn, "block_number"),
        )
    changes.transaction.append(table, new_rows)


def _merge_aggregates(
    changes: FillChanges,
    table: Table,
    aggregate: IncrementalAggregate,
    cluster_col: str,
    period_seconds: int | None = None,
) -> None:
    """Merge changes into an aggregate table, reading only the affected range of the key column `cluster_col`.

    If that column is the start of a period of length `period_seconds`, only fills in that time range are rescanned.
    """
    transaction = changes.transaction
    key_cols = list(aggregate.key)
    stale_keys = (
        None
        if changes.withdrawn is None
        else changes.derive(changes.withdrawn).select(key_cols).distinct()
    )
    range_filter = in_range_of(
        (
            changes.arrived
            if stale_keys is None
            else changes.arrived.select(key_cols).union(stale_keys)
        ),
        cluster_col,
    )
    updates = aggregate.updated(
        transaction.read(table).filter(range_filter), changes.arrived
    )
    if stale_keys is not None:
        fills = transaction.read(FILLS)
        if period_seconds:
            start_ts, end_ts = stale_keys.agg(
                F.min(cluster_col), F.max(cluster_col) + period_seconds - 1
            ).first()
            fills = fills.filter(
                col("block_timestamp").between(lit(start_ts), lit(end_ts))
            )
        updates = updates.join(stale_keys, key_cols, "left_anti").unionByName(
            aggregate.of(_filter_by_keys(changes.derive(fills), stale_keys))
        )
    transaction.upsert(table, updates, also_delete=stale_keys, within=range_filter)


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to the distinct `keys` after a Bloom prefilter. The result is exact."""
    return skew_join(
        bloom_prefilter(df, keys, keys.count()), keys, keys.columns, "left_semi"
    )


def _assign_session_ids(intervals: DataFrame) -> DataFrame:
    """Assign the same `period` to a taker's intervals that overlap or are within the session gap of each other."""
    taker_window = Window.partitionBy("taker").orderBy("first_second")
    max_previous_end = F.max("last_second").over(
        taker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = intervals.withColumn(
        "pauses", col("first_second") - max_previous_end > SESSION_GAP_SECONDS
    )
    return with_gap_flags.withColumn("period", count_if("pauses").over(taker_window))
