"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Its tasks run Python code that is pickled by
value, so executors need numpy, pandas, pyarrow and the tokenizer packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
