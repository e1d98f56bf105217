"""Run a single operator on its full input table: ``python -m tickbars.llm --help``."""

import inspect

from tickbars.llm import queries
from tickbars.llm.command import run_command

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    run_command(
        {name: job for name, job in functions if job.__module__ == queries.__name__}
    )
