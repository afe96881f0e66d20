"""Spark-native analytics for web access logs, text corpora and user-item ratings.

Every public function takes and returns DataFrames (or writes tables and
returns them re-read), so the same code runs on a laptop or a cluster.

The few operators that run Python on executors (Arrow and pandas stages) use
functions from this package; the package is registered to be pickled by value
so that executors need no installed copy of it.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
