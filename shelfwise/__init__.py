"""shelfwise: retail inventory and purchasing analytics on Spark.

Every report is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so the same code answers for one SKU or for the
whole catalogue and scales with the cluster.  Sub-packages:

* ``sources``   -- declared table schemas, readers and writers (JSON Lines,
  versioned tables, upserts).
* ``functions`` -- column expressions: SKU layout, size labels, ISO dates,
  UTC calendar fields.
* ``operators`` -- the reports and their building blocks.
* ``plans``     -- runnable jobs: read the tables under a folder, apply an
  operator with its parameters and optionally store the result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
