"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* `doc_id` may be null or duplicated, and each row is treated as a separate document;
* empty input produces an empty result with the usual schema;
* operators that add columns overwrite input columns of the same name, and other operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
