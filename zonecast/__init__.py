"""Incident analytics and forecasting by location and time, on Apache Spark.

A *zone* belongs to a *district*. A *band* is one of the six four-hour blocks of a day, *dow* is the
day of the week with Monday as 0, and a *slot* is a (zone, dow, band) combination. Tables that mix
city, district and zone rows identify each row's location by *level* and *unit*.
"""

__version__ = "0.1.0"
