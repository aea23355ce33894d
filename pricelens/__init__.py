"""pricelens: retail price analytics on Apache Spark.

Stores are scraped for product prices; the raw observations are staged,
rolled up per product and day, compared day to day and summarised for a
price-tracking dashboard.  Every step is a plain function from DataFrames to
DataFrames, so a whole job is one lazy Spark plan that Catalyst optimises.

Layout:

* ``sources``   -- CSV exports, raw tables, views, stored result pages.
* ``functions`` -- column expressions (exact means, rounding, parsing, ids).
* ``operators`` -- DataFrame transforms: staging, history, reports, quality,
  catalogue, listings, sketches, identity groups and models.
* ``plans``     -- whole jobs over a folder of tables, plus the incremental
  history store.
* ``streaming`` -- Structured Streaming versions of the history jobs.
"""

__version__ = "0.1.0"
