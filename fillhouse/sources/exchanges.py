"""Exchange contract and fill event configuration, and log filters for each indexing mode."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

from fillhouse.functions.hexwords import to_unprefixed_hex

# The contract generations included in each indexing mode.
MODES = {"v1": ("v1",), "v2": ("v2",), "all": ("v1", "v2"), "both": ("v1", "v2")}

MAX_SETTINGS_ROWS = 1_000


@dataclass(frozen=True)
class Contract:
    address: str
    name: str
    version: str


@dataclass(frozen=True)
class Exchanges:
    """A small set of exchange settings, inlined as literals to filter and label logs without a join."""

    contracts: tuple[Contract, ...]
    topic_versions: Mapping[str, str]

    @classmethod
    def from_tables(cls, contracts: DataFrame, layouts: DataFrame) -> Self:
        settings = contracts.unionByName(layouts, allowMissingColumns=True)
        rows = settings.coalesce(1).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"Exchange settings are limited to {MAX_SETTINGS_ROWS} contracts and events."
            )
        return cls(
            tuple(
                Contract(r.address, r.exchange_name, r.exchange_version)
                for r in rows
                if r.address
            ),
            {r.topic0: r.exchange_version for r in rows if r.topic0},
        )

    def is_listed(self, mode: str = "all") -> Column:
        """Return a predicate for logs emitted by one of the mode's contracts."""
        versions = versions_for_mode(mode)
        return lower("address").isin(
            [c.address.lower() for c in self.contracts if c.version in versions]
        )

    def matches(self, mode: str) -> Column:
        """Return a predicate for logs whose contract and event both belong to the mode, even if malformed."""
        return self.is_listed(mode) & self.layout().isin(*versions_for_mode(mode))

    def name(self) -> Column:
        """Return the name of a log's contract, or 'unknown'."""
        names = {contract.address.lower(): contract.name for contract in self.contracts}
        return coalesce(_look_up(names, lower("address")), lit("unknown"))

    def layout(self) -> Column:
        """Return a log's data layout version based on its event signature, or null for unknown events."""
        versions = {
            topic.lower().removeprefix("0x"): v
            for topic, v in self.topic_versions.items()
        }
        return _look_up(versions, to_unprefixed_hex("topic0"))


def versions_for_mode(mode: str) -> tuple[str, ...]:
    if mode not in MODES:
        raise ValueError(
            f"Unknown contracts mode {mode!r}; choose one of {', '.join(MODES)}."
        )
    return MODES[mode]


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    entries = [lit(text) for pair in mapping.items() for text in pair]
    return try_element_at(create_map(*entries).cast("map<string,string>"), key)
