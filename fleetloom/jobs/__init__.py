"""Batch jobs that write data: loads, conversions, store maintenance and exports."""
