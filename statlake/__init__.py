"""statlake: Spark jobs that turn landed public statistical releases into
typed bronze, silver and gold tables, plus the reports built on them."""

from pyspark import cloudpickle as _cloudpickle

import statlake as _self

# Functions of this package that run inside Python tasks (archive, workbook
# and HTML readers) are shipped with the task by value, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_self)
