"""Input tables, the partitioned attempt store and the delimited-text exports.

Functions that run inside Spark tasks are sent to the executors with their code,
so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
