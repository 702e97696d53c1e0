"""Spark jobs for document review, search, redlining and catalog maintenance."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
