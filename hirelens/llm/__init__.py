"""Preparation of training text for language models: crawl archives, near-duplicates, licences,
packing, language, token counts, embeddings, benchmark leaks, toxicity and language-model scores."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, which then need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
