"""Readers for census tables, spreadsheet files and CSV rolls."""
