"""trendlens: Spark jobs for a trending-video service and its comments.

The package turns landed API responses into an hourly snapshot history, rebuilds
the latest-hour marts, labels comments with a sentiment and an emotion, extracts
word tokens for word clouds, and offers reports over the whole history. Every
step is a DataFrame-to-DataFrame function that stays distributed; only the
modules in ``sources`` and ``sinks`` and the jobs in ``plans`` touch storage.
"""

__version__ = "0.1.0"
