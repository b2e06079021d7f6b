"""Data sources and sinks: tables, the job board API, and CSV and JSON files."""
