"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. No other part of the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
