"""CLI entry point. Run with `python -m wattloom` or pass this file to `spark-submit`."""

from wattloom.cli import main

main()
