"""Threshmill: curate text corpora on Spark, from raw crawl to packed token shards.

* ``functions``: column expressions and small per-batch kernels.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``sources``: explicit schemas, file readers and atomically published tables.
* ``streaming``: fault-tolerant Structured Streaming sinks.
* ``plans``: runnable jobs, each a function taking a SparkSession and a data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Python kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
