"""Meter telemetry on Spark: ingestion, per-building history, live averages and energy analytics."""

import sys

from pyspark import cloudpickle

# Pickle by value the few NumPy routines that run inside tasks, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
