"""skyledger: Spark-native analytics over aircraft position reports.

The library answers one central question -- how many distinct flights have
been seen over each country -- and the surrounding data work: decoding the
live report topic, an exact nearest-place reverse geocoder expressed as a
Spark join, replaying stored history as time-ordered messages, keyed count
sinks, per-flight track analytics and data-quality reports.  Every public
function takes and returns Spark DataFrames; nothing is pulled through the
Spark driver.
"""

WATER_LABEL = "International Water"
EARTH_RADIUS_KM = 6371.0

__all__ = ["WATER_LABEL", "EARTH_RADIUS_KM"]
