"""forumlens: Spark analyses of a question-and-answer forum export.

The library ranks tags and tag combinations by answer volume and acceptance,
tracks yearly trends, relates question features to answer outcomes, and
provides the profiling, integrity checks, partitioned rewrites and exports
that support those reports.  Every analysis is a plain function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst can
push filters into the Parquet scan, prune columns and combine aggregates
map-side before any shuffle.

Layout:

* ``sources``   -- declared schemas, table readers, sinks and table rewrites
* ``functions`` -- column expressions (tag splitting, windows, rounding, text flags)
* ``operators`` -- reusable DataFrame building blocks (aggregates, ranking, snapshots)
* ``plans``     -- the analyses and checks, each with its DuckDB reference SQL
* ``streaming`` -- the running tag totals over a stream of arriving files
* ``jobs``      -- one entry point per analysis, taking (spark, data folder)
"""

__version__ = "0.1.0"
