"""Operators that prepare text corpora for training language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` (some also ``lang`` and ``source``)
and return a DataFrame. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
