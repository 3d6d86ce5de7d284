"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of data.

They are pickled by value with the tasks, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
