"""Use fewer shuffle partitions for the LLM tests.

These operators run many small stages, and extra partitions add no coverage.
"""

import pytest

from tests.support import setting


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        yield
