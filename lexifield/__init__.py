"""lexifield: distributional text analytics on Spark DataFrames.

The library turns review text, pre-counted word/context triples and a review
event feed into word statistics: counts, co-occurrence tables, context
distributions, Kullback-Leibler and Jensen-Shannon divergences, clusters and
the geometry of the resulting word space.  Every operator is a function from
DataFrames to DataFrames built on Spark's own functions, so Catalyst plans
the work and the caller decides when it runs.

Subpackages:

* ``functions``  - column expressions (trimming, tokenising, divergence terms)
* ``sources``    - readers for dumps, triples, feeds and stop lists; sinks
* ``operators``  - the table operators (counts, pairs, divergences, ...)
* ``plans``      - complete jobs over a folder of tables, one per query
* ``streaming``  - Structured Streaming jobs over the review feed and dumps
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
