"""Time windows with a fixed lookback or lookahead, partitioned by key and day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence

from fillhouse.functions.clock import DAY


@dataclass(frozen=True)
class Timeline:
    """A window from `back` seconds before each row to `ahead` seconds after, over rows unique by `key` and `second`.

    Each row is replicated to the neighbouring days whose windows include it. A window partition therefore has
    at most one row per second of the day plus the lookback and lookahead, regardless of skew or history length.
    """

    key: str
    second: str
    back: int = 0
    ahead: int = 0

    def up_to(self, offset: int) -> WindowSpec:
        """Return a window from at least `back` seconds before the current row to `offset` seconds after it.

        Spark evaluates this expanding frame in one pass. A sliding sum is the difference of two cumulative sums.
        """
        window = Window.partitionBy(self.key, "_day").orderBy(self.second)
        return window.rangeBetween(Window.unboundedPreceding, offset)

    def measure(self, rows: DataFrame, **measures: Column) -> DataFrame:
        """Return each row's key and second, along with `measures` defined over `up_to` windows."""

        def day_index(offset: int) -> Column:
            return floor((col(self.second) + offset) / DAY)

        return (
            rows.withColumn(
                "_day", explode(sequence(day_index(-self.ahead), day_index(self.back)))
            )
            .withColumns(measures)
            .filter(col("_day") == day_index(0))
            .select(self.key, self.second, *measures)
        )
