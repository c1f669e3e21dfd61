"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

The operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
