"""Text preprocessing for language model training: cleaning, deduplication, tokenization, packing and vector search.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Token ids are stored as one binary value
per row (little-endian unsigned 32-bit integers), which Spark transfers and hashes much faster than an array.
"""

from pyspark import cloudpickle

import depthline

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(depthline)
