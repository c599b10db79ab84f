"""Chart, market, release and talent analytics, built on the warehouse models.

Windows are partitioned by release, distributor or title after aggregating to at most one row per
day, so partition size is bounded by the number of calendar days.
"""
