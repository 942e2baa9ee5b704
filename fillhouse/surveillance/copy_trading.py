"""Detect takers who repeatedly trade the same side of the same token 1 to 60 seconds after another taker.

A cell is one (token, side, minute) join key, and a self-join on a hot cell would be quadratic. A qualifying pair
must match in several tokens, so it matches either in a cold cell, where the join is cheap, or in two hot cells,
which is rare. Hot cells are then probed only for these candidate pairs. The result is exact.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, pmod, struct

from fillhouse.functions.clock import MINUTE, period_start
from fillhouse.operators.joins import skew_join, tiled_join
from fillhouse.operators.rows import top_per_key
from fillhouse.sources.scratch import advance_state, materialize
from fillhouse.trades import timestamped_fills

# Up to this many takers per (token, side, minute) cell, a direct join is cheaper than skew handling.
HOT_CELL_SIZE = 64

# A taker with more hot-cell rows than this would produce too many cell pairs, so it is joined on single cells.
LOW_VISIT_THRESHOLD = 24

_CELL_KEY = ["token_id", "maker_side", "minute"]
_PAIR_KEY = ["leader", "follower"]
_FOLLOW_CONDITION = "leader != follower and (second > after or second <= until)"


def copy_trading_pairs(
    fills: DataFrame, min_tokens: int = 3, crowd_size: int = HOT_CELL_SIZE
) -> DataFrame:
    """Return each (leader, follower) pair matched in at least `min_tokens` `tokens`, with its `following_fills`."""
    activity = materialize(
        timestamped_fills(fills)
        .groupBy(
            "token_id",
            "maker_side",
            period_start(MINUTE).alias("minute"),
            pmod("block_timestamp", lit(MINUTE)).alias("second"),
            col("taker").alias("follower"),
        )
        .agg(count("*").alias("fills"))
    )
    token_counts = activity.groupBy("follower").agg(
        count_distinct("token_id").alias("tokens")
    )
    eligible_takers = token_counts.filter(col("tokens") >= min_tokens)
    followers = advance_state(
        activity, skew_join(activity, eligible_takers, "follower", "left_semi")
    )
    leaders = materialize(_lead_windows(followers))
    hot_cells = materialize(
        leaders.groupBy(_CELL_KEY).count().filter(col("count") > crowd_size)
    )
    if hot_cells.isEmpty():
        matches = skew_join(followers, leaders, _CELL_KEY).filter(_FOLLOW_CONDITION)
    else:
        cold_matches = skew_join(
            skew_join(followers, hot_cells, _CELL_KEY, "left_anti"), leaders, _CELL_KEY
        ).filter(_FOLLOW_CONDITION)
        cold_matches = materialize(
            cold_matches.groupBy(*_PAIR_KEY, "token_id").agg(
                F.sum("fills").alias("fills")
            )
        )
        followers = _filter_to_hot_cells(followers, hot_cells, "follower")
        leaders = _filter_to_hot_cells(leaders, hot_cells, "leader")
        candidate_pairs = (
            cold_matches.select(_PAIR_KEY)
            .union(_hot_cell_candidate_pairs(followers, leaders, min_tokens))
            .distinct()
        )
        matches = cold_matches.union(
            _probe_candidate_pairs(candidate_pairs, followers, leaders)
        )
    return (
        matches.groupBy(_PAIR_KEY)
        .agg(
            count_distinct("token_id").alias("tokens"),
            F.sum("fills").alias("following_fills"),
        )
        .filter(col("tokens") >= min_tokens)
    )


def _lead_windows(followers: DataFrame) -> DataFrame:
    """Compute the seconds that follow a taker's fills in each cell: later than `after`, or up to and including `until`.

    A fill's window covers the rest of its minute and the next minute up to the same second. Keeping one row per
    cell and leader avoids double counting a fill that follows several fills by the same leader.
    """
    windows = followers.selectExpr(
        "token_id",
        "maker_side",
        "follower as leader",
        f"stack(2, minute, second, null, minute + {MINUTE}, null, second) as (minute, after, until)",
    )
    return windows.groupBy(*_CELL_KEY, "leader").agg(
        F.min("after").alias("after"), F.max("until").alias("until")
    )


def _filter_to_hot_cells(
    rows: DataFrame, hot_cells: DataFrame, taker: str
) -> DataFrame:
    """Keep rows in hot cells, adding the cell size (`count`) and the taker's number of hot-cell rows (`visits`)."""
    hot_rows = materialize(skew_join(rows, hot_cells, _CELL_KEY))
    return advance_state(
        hot_rows,
        skew_join(
            hot_rows, hot_rows.groupBy(taker).agg(count("*").alias("visits")), taker
        ),
    )


def _hot_cell_candidate_pairs(
    followers: DataFrame, leaders: DataFrame, min_tokens: int
) -> DataFrame:
    """Return a superset, with duplicates, of the pairs that match in hot cells of at least `min_tokens` tokens.

    Prefix filtering: such a pair must match outside the follower's `min_tokens` - 1 hottest tokens, so start there.
    """
    pair_counts = followers.groupBy("follower", "token_id").agg(
        F.sum("count").alias("pairings")
    )
    hottest_tokens = top_per_key(
        pair_counts, ["follower"], [desc("pairings"), "token_id"], min_tokens - 1
    )
    prefix_rows = materialize(
        skew_join(followers, hottest_tokens, ["follower", "token_id"], "left_anti")
    )
    is_low_activity = col("visits") <= (LOW_VISIT_THRESHOLD if min_tokens > 1 else 0)

    def build_cell_pairs(
        left: DataFrame, right: DataFrame, taker: str, *time_cols: str
    ) -> DataFrame:
        other_cells = right.select(
            taker,
            struct(*_CELL_KEY).alias("other_cell"),
            struct(*time_cols).alias(f"{taker}_there"),
        )
        return (
            left.filter(is_low_activity)
            .join(other_cells.filter(is_low_activity), taker)
            .filter("token_id != other_cell.token_id")
        )

    two_cell_matches = tiled_join(
        build_cell_pairs(prefix_rows, followers, "follower", "second"),
        build_cell_pairs(leaders, leaders, "leader", "after", "until"),
        [*_CELL_KEY, "other_cell"],
    ).filter(
        "follower_there.second > leader_there.after or follower_there.second <= leader_there.until"
    )
    frequent_follower_matches = tiled_join(
        prefix_rows.filter(~is_low_activity), leaders, _CELL_KEY
    )
    frequent_leader_matches = tiled_join(
        prefix_rows.filter(is_low_activity), leaders.filter(~is_low_activity), _CELL_KEY
    )
    candidate_dfs = (
        df.filter(_FOLLOW_CONDITION).select(_PAIR_KEY)
        for df in (two_cell_matches, frequent_follower_matches, frequent_leader_matches)
    )
    return reduce(DataFrame.union, candidate_dfs)


def _probe_candidate_pairs(
    pairs: DataFrame, followers: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Find each candidate pair's matches in hot cells, joining from the side with fewer hot-cell rows."""
    rows_by_role = {"follower": followers, "leader": leaders}
    for taker, rows in rows_by_role.items():
        pairs = skew_join(
            pairs,
            rows.select(taker, col("visits").alias(f"{taker}_visits")).distinct(),
            taker,
        )
    pairs = materialize(pairs)

    def find_matches(condition: str, start_role: str, other_role: str) -> DataFrame:
        probe_rows = skew_join(
            pairs.filter(condition), rows_by_role[start_role], start_role
        )
        return (
            skew_join(probe_rows, rows_by_role[other_role], [*_CELL_KEY, other_role])
            .filter(_FOLLOW_CONDITION)
            .select(*_PAIR_KEY, "token_id", "fills")
        )

    follower_side_matches = find_matches(
        "follower_visits <= leader_visits", "follower", "leader"
    )
    return follower_side_matches.union(
        find_matches("follower_visits > leader_visits", "leader", "follower")
    )
