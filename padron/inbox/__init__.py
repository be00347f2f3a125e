"""Ingestion, validation and profiling of the spreadsheet files in the inbox."""
