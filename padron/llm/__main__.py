"""Run a report on a corpus from the command line: ``python -m padron.llm REPORT INPUT [--output DIR]``."""

from padron.cli import main

main(subjects=["llm"])
