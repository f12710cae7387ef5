"""Vectorised kernels that run inside Spark tasks on bounded batches of rows.

They are pickled by value and shipped to the executors with the task, so they must not import from
the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
