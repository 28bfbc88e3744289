"""songlab: Spark jobs for building labelled song-lyrics corpora and classifying them by genre.

Python code that runs inside Spark tasks (the stemming UDF and the stateful
request deduplication) is pickled by value, so executors need nothing from
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
