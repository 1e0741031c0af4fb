"""Command-line entry point for the corpus jobs: `python -m tillstar.llm --help`."""

from tillstar.llm.cli import main

main()
