"""Readers for telemetry sources: tables, text logs, wide files and binary logs."""
