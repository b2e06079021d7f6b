"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenise.

Each module implements one DataFrame operator, and :mod:`regionflow.llm.queries` applies them to the
standard tables. A corpus has an integer ``doc_id`` and a ``text`` column. A *word* is a sequence of
characters delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
