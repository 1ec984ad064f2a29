"""Brute-force reference models of the jobs in plain Python, sharing no code with the library.

Each model takes the input tables and yields the job's expected rows as tuples in column order.
`ANY` is a wildcard for a value that the job is free to choose.
"""

from tests.models import pages, records, requests, settings
from tests.models.common import ANY, MODELS, Tables

__all__ = ["ANY", "MODELS", "Tables", "pages", "records", "requests", "settings"]
