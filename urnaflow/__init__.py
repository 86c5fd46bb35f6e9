"""urnaflow: election-results analytics on Spark.

The package loads polling-place listings and per-section vote counts, resolves
votes to places on accent-insensitive names, builds a place dimension and a
vote fact, answers dashboard selections (tallies, facets, map markers) and
publishes nested JSON documents.  Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

from urnaflow.operators.selection import Selection

__all__ = ["Selection"]
