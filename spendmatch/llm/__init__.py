"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, null ids sort last, each input row produces one output row, extra
columns are ignored regardless of their names, and empty input produces empty output. Each text is processed
in full, so task memory scales with the longest document rather than the size of the corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
