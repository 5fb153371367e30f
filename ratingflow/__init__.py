"""Predict how users rate businesses, with every step running as a Spark job.

The packages build on each other in this order:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers, writers and persisted tables.
* ``models``: model training, tuning and experiments.
* ``incremental``: persisted tables that are updated by merging in new batches.
* ``streaming``: Structured Streaming jobs.
* ``plans``: end-to-end jobs, from an input directory to a result.
"""

__version__ = "0.1.0"
