"""NumPy and Arrow helpers that run inside tasks, on a few megabytes of text at a time.

They travel to the executors with the task, so the library need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
