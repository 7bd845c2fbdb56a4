"""Prepare a text corpus for training language models: deduplicate, score, mix, search and pack.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, they ignore
other columns regardless of name, and filters preserve all columns. Null text is treated as an empty string.
Each text is processed whole, so task memory scales with the longest text rather than the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
