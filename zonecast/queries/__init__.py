"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. To set the output path, call the job in ``zonecast.plans`` or ``zonecast.streaming`` directly.
"""
