"""Data sources and sinks: message folders, tables, result files and shared storage."""
