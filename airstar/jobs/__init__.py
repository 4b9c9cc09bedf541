"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet file per table (``city_registry``,
``raw_documents``, ``api_responses``, ``wh_city``, ``wh_hour``,
``wh_fact``). Every job returns a DataFrame; jobs that write (the clean CSV,
the star, landed documents, streams) write under a fresh folder in the
session's checkpoint root and return what they wrote, read back.
"""
