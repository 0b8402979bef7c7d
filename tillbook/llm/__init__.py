"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unlike the warehouse jobs, most of these run
NumPy on Arrow batches inside Spark tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
