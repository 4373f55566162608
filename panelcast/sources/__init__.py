"""Readers and writers for the panel's tables: stats feed, schedules, requests, models."""

from panelcast.sources.stats import ingest_stats, load_stats, read_stats
from panelcast.sources.schedules import ingest_schedules, load_schedules, read_schedules
from panelcast.sources.requests import load_card_requests
from panelcast.sources.models import load_tree_nodes

__all__ = [
    "ingest_stats", "load_stats", "read_stats", "ingest_schedules", "load_schedules",
    "read_schedules", "load_card_requests", "load_tree_nodes",
]
