"""Corpus preprocessing for language model training: filtering, deduplication, tokenisation and sharding.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these rules:

- Null text is treated as empty. Texts are never truncated.
- Other columns pass through. A result column overwrites any input column with the same name.
- IDs may be null or duplicated. When documents are sorted, null IDs come last and the text breaks ties.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
