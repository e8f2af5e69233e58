"""aqmart: air-quality readings to compliance marts on Apache Spark.

Hourly pollutant readings, polled from a provider API and landed as raw
deliveries and responses, are merged into staging, shaped into a star
schema with daily statistics in each station's local time, judged against
legal limits and their yearly allowances, checked for data quality and
summarised for dashboards, all as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
