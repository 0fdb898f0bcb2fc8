"""daymart: batch analytics over day-partitioned warehouse tables, built on Spark DataFrames.

Subpackages:

* ``sources``   - fixed table schemas, readers, loads, sinks, catalog tables and compaction.
* ``functions`` - column expressions: JSON paths, day keys, casts and tokenisation.
* ``operators`` - reusable DataFrame operators: order reduction, skew-safe ranking and frames,
  joins, skew aggregation, row layout and user map/reduce steps.
* ``plans``     - the reports and jobs, each a function of DataFrames plus a ``run_*`` entry point
  that reads a warehouse folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
