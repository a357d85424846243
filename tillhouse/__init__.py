"""Tillhouse: a retail data warehouse on Spark, from the raw order extract to audited KPIs."""

from tillhouse.reporting.dashboard import Dashboard, Selection
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.star import Star

__all__ = ["Dashboard", "Extract", "Selection", "Settings", "Star", "TableStore"]
