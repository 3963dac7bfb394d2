"""Landed inputs, the warehouse tables and the published outputs."""

from encore.sources.tables import (
    FACTS,
    PLAY_PAGES,
    TRACK_DOCUMENTS,
    TRACKS,
    Warehouse,
    read_documents,
    read_facts,
    read_pages,
    read_table,
    read_tracks,
)

__all__ = [
    "FACTS",
    "PLAY_PAGES",
    "TRACKS",
    "TRACK_DOCUMENTS",
    "Warehouse",
    "read_documents",
    "read_facts",
    "read_pages",
    "read_table",
    "read_tracks",
]
