"""End-to-end pipelines that turn a folder of raw files into a folder of reports."""
