"""Operators that turn a raw text corpus into training data for language models.

* Filtering: ``toxicity``, ``languages``, ``urls`` and ``licenses``.
* Deduplication: ``simhash``, ``embeddings``, ``substrings``, ``suffixes`` and ``fingerprints``.
* Pattern mining: ``collocations`` and ``periodic``.
* Tokenisation: ``bpe`` and ``packing``.

Operators take DataFrames and select only the columns they need, so extra input columns never cause
name collisions. ``queries`` applies the operators to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
