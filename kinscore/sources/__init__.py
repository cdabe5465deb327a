"""Warehouse readers and storage for job outputs."""
