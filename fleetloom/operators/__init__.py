"""Reusable DataFrame operators for load, report and streaming jobs."""
