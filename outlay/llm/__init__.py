"""Text preprocessing for language-model training: filtering, deduplication, mixing and output.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``) and ignore all other columns, regardless of their names. Nothing else in the library
depends on this package. Its code is pickled by value and shipped with each task, so executors need
its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
