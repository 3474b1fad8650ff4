"""Tornado event analytics on Spark: ingest two feeds, then build, validate and publish a unified event table."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
