"""Batch and streaming analytics for market, clickstream, sensor and weather feeds on Spark.

Python that runs inside tasks (the Arrow codecs and the stateful stream
processors) is shipped to executors by value, so a cluster does not need this
package installed on every node.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
