"""Text corpus preprocessing for language model training.

Each operator documents its required input columns, usually ``doc_id`` and ``text``. Operators that
evaluate documents ignore all other columns; operators that filter documents preserve the input
columns. Null text is treated as an empty string, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
