"""Cleaning, profiling, rating models and text enrichment for short-term rental listings, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
