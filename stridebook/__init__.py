"""Spark pipelines that build athlete training logs from health exports and activity feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
