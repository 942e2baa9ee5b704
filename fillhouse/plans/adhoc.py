"""Ad-hoc SQL over the store."""

from pyspark.sql import DataFrame

from fillhouse.sources.store import Store
from fillhouse.sources.tables import (
    DERIVED_TABLES,
    FILLS,
    MARKETS,
    STORE_TABLES,
    TOKENS,
    TRADES,
)
from fillhouse.streaming.views import live_views
from fillhouse.trades import as_trades, with_token_context

DEFAULT_LIMIT = 50

TOP_QUESTIONS = """
    SELECT question, CAST(sum(usd_units) AS DOUBLE) / 1e6 AS volume
    FROM exact_trades
    GROUP BY question
    ORDER BY sum(usd_units) DESC, question NULLS LAST
    LIMIT 10
"""


def register_views(store: Store) -> None:
    """Register the store's tables, the `trades` view and the streaming tables as temporary views for `spark.sql`.

    `exact_trades` extends `trades` with `usd_units` and `share_units`, which can be summed without precision loss.
    """
    tables = {
        table.name: store.read(table)
        for table in (*STORE_TABLES, *DERIVED_TABLES)
        if store.has(table)
    }
    trades = as_trades(with_token_context(*map(store.read, (FILLS, TOKENS, MARKETS))))
    exact_trades = trades.select(*TRADES.columns, "usd_units", "share_units")
    views = {
        **live_views(store),
        "trades": trades.select(TRADES.columns),
        "exact_trades": exact_trades,
    }
    for name, rows in (tables | views).items():
        # The projection makes the view read-only. Spark allows inserts into a bare scan, which would bypass commits.
        rows.select("*").createOrReplaceTempView(name)


def run_sql(store: Store, statement: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Run a Spark SQL statement against the latest state of the store and return the first `limit` rows."""
    store.refresh()
    register_views(store)
    return store.spark.sql(statement).limit(limit)
