"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes the full text and treats
null as empty. Additional columns may have any name, but are overwritten if they collide with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run the array code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
