"""CLI entry point for the corpus queries: ``python -m storemetrics.llm QUERY --data-dir FOLDER``."""

from storemetrics.cli import main
from storemetrics.llm.queries import QUERIES

main(jobs={query.__name__: query for query in QUERIES})
