"""Operators that prepare a text corpus for training language models. See README.md in this folder for details.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
