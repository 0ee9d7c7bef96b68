"""Preparation of text corpora for language-model training, as DataFrame operators.

Each module holds one operator of the form ``DataFrame -> DataFrame``;
``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the plan, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
