"""Gridloom: ingest, clean, featurize and forecast hourly grid readings on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
