"""countyscope: county health, housing and homelessness statistics on Spark.

Cleans landed county health, housing-cost and homelessness extracts,
resamples national series to years, turns a many-to-many region-county
crosswalk into allocation weights, builds and validates a star-schema
warehouse, and reports by state and year.  Every step is a DataFrame
transformation; see ``countyscope.jobs`` for runnable entry points.
"""

__version__ = "0.1.0"
