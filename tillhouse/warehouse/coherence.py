"""Keep published warehouse tables consistent with each other when only some of them are written.

A table that can't be refreshed is unpublished in the same commit, so reads fail rather than return stale data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from tillhouse.operators.constraints import (
    ParentKeys,
    count_violations,
    raise_on_violations,
)
from tillhouse.schema import DIMENSIONS, FACTS, WAREHOUSE
from tillhouse.session import once_each
from tillhouse.settings import Settings
from tillhouse.sources.store import Commit, Snapshot
from tillhouse.warehouse.exports import publish_exports
from tillhouse.warehouse.facts import rejects_table
from tillhouse.warehouse.star import Star

ParentKeysLookup = Callable[[str], dict[str, ParentKeys]]

# The table that tracks which version of each order the stored fact_order reflects.
ORDER_VERSIONS_KEY = "order_versions"
# Metadata keys for the reports stored with a build, and for a source-built dim_channel's ids in surrogate key order.
REPORTS_KEY = "reports"
CHANNEL_IDS_KEY = "channel ids"

UPSTREAM_TABLES = {
    "mart_sales_daily": ("fact_order",),
    "mart_product_sales_daily": ("fact_order", "fact_order_item"),
    "mart_sessions_by_source_daily": ("fact_web_session",),
    "mart_users_periods": ("fact_web_session",),
    "mart_nps_periods": ("fact_nps_response",),
    "mart_ticket_periods": ("fact_order", "mart_sales_daily"),
    ORDER_VERSIONS_KEY: ("fact_order",),
}

log = logging.getLogger(__name__)


class KeyConflict(Exception):
    """Raised when the keys of new rows would conflict with a stored dimension."""


def make_parent_keys_lookup(
    star: Star, cache: dict[str, ParentKeys] | None = None
) -> ParentKeysLookup:
    """Return a function that maps a table to the keys of the dimensions it references. Each dimension is read once.

    `cache` holds the keys of dimensions that were read earlier and have not changed since. It is updated in place.
    """
    cache = {} if cache is None else cache

    @once_each
    def get_keys(name: str) -> ParentKeys:
        if name not in cache:
            cache[name] = ParentKeys.of(star.read(name, DIMENSIONS[name].id))
        return cache[name]

    return lambda table: {
        parent: get_keys(parent) for parent in WAREHOUSE[table].references.values()
    }


def enforce_constraints(
    star: Star, names: Collection[str], get_parent_keys: ParentKeysLookup | None = None
) -> None:
    """Raise `ConstraintError` unless the named tables meet all their constraints, foreign keys included."""
    get_parent_keys = get_parent_keys or make_parent_keys_lookup(star)
    raise_on_violations(
        star.spark,
        lambda name: count_violations(
            star.read(name), WAREHOUSE[name], get_parent_keys(name)
        ),
        names,
    )


def check_channels(snapshot: Snapshot, settings: Settings) -> None:
    """Check that the settings match any source-built dim_channel, since facts take channel keys from the settings."""
    ids_by_key = dict(enumerate(snapshot.notes.get(CHANNEL_IDS_KEY, ()), start=1))
    keys_match = all(
        ids_by_key.get(key) == channel.id
        for key, channel in settings.channels_by_key.items()
    )
    if CHANNEL_IDS_KEY in snapshot.notes and not keys_match:
        raise KeyConflict(
            f"the settings number the channels differently from dim_channel in {snapshot.folder}"
        )


def unpublish_stale_tables(
    before: Snapshot, commit: Commit, rebuilt: Collection[str]
) -> None:
    """Unpublish tables that reference a rebuilt dimension whose keys changed, or are downstream of a rebuilt table."""
    other_tables = [
        name for name in WAREHOUSE if name in before and name not in rebuilt
    ]
    referenced = {
        parent
        for name in other_tables
        for parent in WAREHOUSE[name].references.values()
    }
    rekeyed = {
        name
        for name in referenced
        if name in rebuilt and not _preserves_keys(before, commit, name)
    }
    stale = {
        name
        for name in other_tables
        if rekeyed & set(WAREHOUSE[name].references.values())
    }
    for name, upstream in UPSTREAM_TABLES.items():
        if (
            name in before
            and name not in rebuilt
            and {*stale, *rebuilt} & set(upstream)
        ):
            stale.add(name)
    if stale:
        log.warning(
            "withdrawn until they are built again: %s", ", ".join(sorted(stale))
        )
    for name in [*stale, *(rejects_table(name) for name in stale if name in FACTS)]:
        commit.withdraw(name)
    _unpublish_reports(commit)


def refresh_exports(before: Snapshot, commit: Commit) -> None:
    """Refresh the exports of updated tables, and unpublish the last build's reports if any table changed."""
    stale = [name for name in before.exported if name not in commit.exported]
    publish_exports(Star(commit.spark, stored=commit), commit, stale)
    if commit.tables != before.tables:
        _unpublish_reports(commit)


def _unpublish_reports(commit: Commit) -> None:
    for name in commit.notes.pop(REPORTS_KEY, ()):
        commit.withdraw(name)


def _preserves_keys(before: Snapshot, after: Snapshot, name: str) -> bool:
    """Return whether every existing surrogate key still maps to the same dimension member."""
    if name not in before:
        return False
    join_keys = [DIMENSIONS[name].id, *DIMENSIONS[name].unique]
    return before.read(name).join(after.read(name), join_keys, "anti").isEmpty()
