"""Text preprocessing for LLM training: filtering, deduplication, redaction, scoring, mixing and packing.

Operators take a DataFrame with a BIGINT ``doc_id`` and a STRING ``text``. Words are split on ASCII whitespace, and null
text is treated as empty. Other columns never affect the result, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
