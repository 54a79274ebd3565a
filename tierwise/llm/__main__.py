"""CLI entry point for the corpus queries: ``python -m tierwise.llm --help``."""

from tierwise.cli import main
from tierwise.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
