"""Command-line entry point for the corpus operators."""

from wardtally.catalog import get_module_commands
from wardtally.cli import main
from wardtally.llm import queries

if __name__ == "__main__":
    main(offered=get_module_commands(queries))
