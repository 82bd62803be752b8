"""vectorloom: build text-embedding datasets and exact nearest-neighbour ground truth on Spark.

The library turns a passage corpus into model inputs, embeds them in resumable chunks with a
caller-supplied model, audits the resulting shard store and progress reports, assembles a
text-plus-vector dataset and computes exact cosine ground truth for vector-search benchmarks.
Every step is a DataFrame job; only sinks and validation gates start Spark actions.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (vector search, shard I/O, model calls) are pickled with
# their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
