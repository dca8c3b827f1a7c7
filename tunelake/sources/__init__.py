"""Sources: raw JSON and CSV files, as line sets or folders, into typed DataFrames."""

from tunelake.sources.csv_events import parse_event_csv_lines, read_event_csv
from tunelake.sources.manifest import file_manifest

__all__ = [
    "file_manifest",
    "parse_event_csv_lines", "read_event_csv",
    
]
