"""loglens: security-log analytics on Apache Spark.

Firewall, authentication, DNS and anti-malware logs go in as DataFrames (Parquet
tables or uploaded CSV files); detections, rankings, time series and a 0-100
threat score come out as DataFrames, in batch and with Structured Streaming.

Layout:

- ``functions``: Column expressions shared by every job (detection rules, text
  formats, time parsing, CSV field splitting).
- ``sources``: readers for the log tables and for raw uploaded CSV lines.
- ``operators``: DataFrame -> DataFrame analytics, one module per log family.
- ``plans``: whole jobs that read tables from a folder and return or write results.
- ``streaming``: incremental versions of the jobs over arriving log files.
"""

__version__ = "0.1.0"
