"""Preparing text corpora for training language models.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a data folder.  Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# The functions that run in Python on executors travel with the job, so the
# package needs to be installed only where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
