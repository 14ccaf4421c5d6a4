"""scorelake: sports feed loading and shooting analytics as Spark jobs.

The package turns landed basketball and football feeds (shot charts, player
statistics, game-log result sets, nested match and event documents, fixture
envelopes) into keyed, idempotently loaded tables and into shooting reports.
Every job is a DataFrame plan; nothing is gathered on the driver.

Subpackages:

* ``functions``  -- column expressions (point values, URLs, coordinate reshaping).
* ``sources``    -- readers of landed feeds and result-set decoding.
* ``operators``  -- reusable DataFrame operators: version picking, keyed tables,
  document stores, data-quality checks, comparisons.
* ``plans``      -- the jobs themselves: loads, reports and analyses.
* ``streaming``  -- Structured Streaming variants of the incremental loads.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python tasks (pandas UDFs,
# mapInPandas steps) are shipped with the task by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
