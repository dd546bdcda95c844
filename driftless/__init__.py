"""driftless: keep a vector search index in step with a mutable, keyed table, on Spark.

The library covers the whole data path of such a setup:

* ``sources``    readers for the raw export, the upsert log and the commit timeline, and the
                 two stores the jobs write: a keyed table (base plus one batch per commit) and a
                 vector index (base plus patch batches, partitioned by search cell).
* ``functions``  column expressions: lenient number parsing, index defaults, vector checks,
                 cosine distance and report columns.
* ``operators``  DataFrame-to-DataFrame steps: ingest and cleaning, version picking (precombine),
                 upsert acceptance, change sets, bookmarks, embedding, search and clustering.
* ``plans``      the jobs users run, each taking ``(spark, data_dir)``: ingest, snapshot and
                 incremental reads, index build, sync, freshness checks and search.
* ``streaming``  the same sync and upsert jobs driven by Structured Streaming.
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions that run inside tasks (the encoder, the vector scorer) are shipped with the task
# by value, so executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
