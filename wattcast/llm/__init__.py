"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents, pages or chat turns:
finding near copies, removing repeated passages and benchmark text, judging
quality, filtering URLs, tokenising, sharding and archiving. Nothing else in
the package depends on this folder.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions with the task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
