"""Spark-native preparation of a property graph from relation, evidence and entity tables.

Subpackages:

- ``functions``: column expressions (stripping, missing markers, array members, roll-ups)
- ``operators``: DataFrame-to-DataFrame steps (extract, clean, merge, endpoint checks, profiles)
- ``sources``: readers and writers (Parquet tables, pipe-delimited extracts, stages, JDBC)
- ``plans``: the jobs and queries, each a function of a session and a source folder
- ``streaming``: incremental versions of the roll-up, edge and ingest jobs
"""
