"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
preserve all rows and other columns, and overwrite any input column with the same name. Empty input
produces empty output. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
