"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, beside it,
the ready-made job over the ``documents`` or ``pages`` table. Nothing outside
this subpackage depends on it.

Functions that run inside Spark tasks are sent to the executors with their code,
so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
