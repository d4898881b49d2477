"""NumPy kernels that run inside Spark tasks, on groups already partitioned to fit in one task.

Kernels are pickled by value and shipped with the task, so the library need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
