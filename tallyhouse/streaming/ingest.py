"""Streaming ingestion of page hit files."""

from __future__ import annotations

from functools import partial

from tallyhouse.plans.web.events import PAGE_HITS, ingest_events
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import Stream


def page_hits_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that ingests each new raw event file into ``page_hits`` and its quarantine table exactly once."""
    return Stream(
        warehouse, PAGE_HITS.name, WEB_EVENTS, partial(ingest_events, warehouse)
    )
