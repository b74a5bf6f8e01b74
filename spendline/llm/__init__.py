"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its operators select only the columns they need,
so extra columns never cause name collisions. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
