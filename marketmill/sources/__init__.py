"""Typed scans of the stored tables and captured pages, and the table sinks."""
