"""NumPy kernels for the corpus operators. Each processes one text or one bounded batch or sample.

Kernels are pickled by value with the tasks, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
