"""tarmac: airline on-time analytics on Apache Spark.

Cleaning, delay reports, distribution and association statistics, a linear
model of arrival delay, CSV export handling and streaming maintenance of the
flight-record store, all written as Spark DataFrame, SQL and MLlib jobs.
"""

__version__ = "0.1.0"
