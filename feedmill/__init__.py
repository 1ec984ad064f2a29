"""Extract records from landed paginated JSON API responses and build reports from request logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
