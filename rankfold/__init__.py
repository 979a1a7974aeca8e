"""rankfold: Spark jobs for movie-rating analytics and delivery-ranking snapshots.

The package is organised by role:

* ``sources``   -- readers that turn raw landed inputs (CSV lines, JSON ranking
                   payloads, XML licence feeds, parquet tables) into typed DataFrames,
                   splitting accepted rows from quarantined ones.
* ``functions`` -- column expressions shared by the readers and plans.
* ``operators`` -- reusable DataFrame building blocks: grouped statistics, top-k,
                   latest-wins merges and sinks.
* ``plans``     -- the analytic queries, each a ``DataFrame -> DataFrame`` function.
* ``streaming`` -- Structured Streaming versions of the ingest and running statistics.
* ``jobs``      -- runnable jobs taking ``(spark, root)``: read the tables under
                   ``root``, run a plan, write its outputs, return the result.
"""

__version__ = "0.1.0"
