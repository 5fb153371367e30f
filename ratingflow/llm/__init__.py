"""Text corpus preprocessing for language model training.

* Filtering: ``quality_rules``, ``quality_classifier``, ``toxicity``, ``licences`` and
  ``language_model``.
* Deduplication: ``near_duplicates``, ``sentence_spans`` and ``decontamination``.
* Data layout: ``mixing`` and ``sharding``.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text``. It selects only the
columns it needs, so extra input columns never collide with its internal ones. ``queries`` runs
each operator on the tables in a folder. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
