"""Readers for the stored history, the report topic, the gazetteer and the count log."""

from skyledger.sources.tables import (
    POSITION_COLUMNS, read_count_updates, read_country_names, read_history,
    read_positions, read_table, table_path)
from skyledger.sources.gazetteer import populated_places, read_places, read_places_dump
from skyledger.sources.topic import read_messages, read_messages_stream

__all__ = [
    "POSITION_COLUMNS", "read_count_updates", "read_country_names", "read_history",
    "read_positions", "read_table", "table_path", "populated_places", "read_places",
    "read_places_dump", "read_messages", "read_messages_stream",
]
