"""rankfold: learning-to-rank data work on Spark.

The package turns search-feedback logs into ranked relevance judgments, builds
text, vector and cluster features, packages answer lists as training records,
trains and applies rankers, and scores them by NDCG.  Every job is a Spark
DataFrame plan so that the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- readers and writers: Parquet tables, CSV hand-off files,
  text and vocabulary files, framed training-record files.
* ``functions`` -- column expressions (tokenizer patterns, vector maths,
  NDCG gains and discounts).
* ``operators`` -- DataFrame -> DataFrame building blocks (dense ids, ranks
  within groups, judgments, lists, word pieces, mixtures, metrics).
* ``plans``     -- whole jobs that read a data folder and return a result.
* ``streaming`` -- incremental vote totals from a growing feedback log.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs on executors (pandas UDFs and grouped maps) refers to
# helpers of this package.  Pickling the package's functions and classes by
# value ships them with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
