"""Text corpus preprocessing for language model training."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
