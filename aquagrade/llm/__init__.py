"""Operators that turn a table of documents into training data for language models.

A document is a row with `doc_id` and `text`; some operators also read `lang` and `source`. Unless
an operator documents otherwise, null text is treated as empty, any other null is treated as a
distinct value, texts are never truncated, and empty input produces empty output. Extra input
columns never affect the result, and are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
