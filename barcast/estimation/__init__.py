"""NumPy routines that run inside model-fitting tasks, on series that Spark has sliced, sorted and partitioned.

These modules are pickled by value, so executors need NumPy, pandas and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
