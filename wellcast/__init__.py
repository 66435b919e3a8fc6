"""Spark jobs for monthly panel time series of water production.

Every station is analysed at once: the raw return lines are cleaned into a
panel (one row per station and month), described, decomposed into trend and
season, modelled and rolled forward month by month.  All heavy work is
expressed with DataFrame operations so that Spark partitions it by station,
file or hash bucket.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "storage"]
