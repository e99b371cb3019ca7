"""Spark-native cleansing and reporting for raw e-commerce order records.

The package turns dirty order records (duplicates, mixed date formats, broken
contacts, inconsistent labels) into one cleaned order table and a set of
reporting marts, using only DataFrame operations so that Catalyst plans and
distributes every step.

Layout:

* ``orderlake.functions``  column expressions (date parsing, title case, contact
  checks, rounding, seeded draws, JSON payload checks)
* ``orderlake.operators``  DataFrame -> DataFrame steps (cleansing rules, marts,
  profiles, audits, feed parsing, status updates, dirty-data generation)
* ``orderlake.sources``    reading and writing the raw, cleaned and mart layers
* ``orderlake.plans``      end-to-end jobs and named queries over a data folder
* ``orderlake.streaming``  Structured Streaming versions of ingestion, cleansing
  and the incrementally maintained marts
"""

__version__ = "0.1.0"
