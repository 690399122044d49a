"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the job that applies it to
the corpus tables of a folder (``documents``, ``labels``, ``pages``, ``embeddings``).
Nothing else in the library depends on this subpackage.
"""

import sys

from cardledger.session import ship_by_value

# Tasks get these functions by value, so executors need not have the package installed.
ship_by_value(sys.modules[__name__])
