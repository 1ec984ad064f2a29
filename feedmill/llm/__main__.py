"""CLI entry point: `python -m feedmill.llm JOB --input FOLDER [--output FOLDER]`."""

import inspect

from feedmill.__main__ import main
from feedmill.llm import queries

if __name__ == "__main__":
    members = inspect.getmembers(queries, inspect.isfunction)
    main(
        catalog={
            name: job for name, job in members if job.__module__ == queries.__name__
        }
    )
