"""airstar: an air-quality time-series warehouse built on Spark.

Landed API documents are parsed into readings, deduplicated into a clean
table, loaded into a star schema (dim_city, dim_time, fact_aqi) with
repeatable upserts and constraint checks, kept current with Structured
Streaming, and reported on by city, day, weekday and month.

Every operator is a DataFrame -> DataFrame function; reading and writing sit
at the edges (``airstar.sources``); whole runs live in ``airstar.plans`` and
``airstar.streaming``; ``airstar.jobs`` runs each of them over a folder of
tables.
"""

__version__ = "0.1.0"
