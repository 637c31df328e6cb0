"""Structured Streaming jobs over extract files arriving in a folder."""

from starload.streaming.ingest import start_extract_ingest
from starload.streaming.counts import start_incident_counts, start_member_first_seen

__all__ = ["start_extract_ingest", "start_incident_counts", "start_member_first_seen"]
