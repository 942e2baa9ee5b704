"""Index and analyse prediction-market fills with Apache Spark."""

from fillhouse.session import build_session
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.store import Store

__all__ = ["Feeds", "Store", "build_session"]
