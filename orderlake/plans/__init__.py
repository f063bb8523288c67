"""Plans: named queries over a lake folder, and the jobs that write the lake.

``queries`` holds one function per named query, taking ``(spark, base_dir)``
where ``base_dir`` holds the landed Parquet tables. ``jobs`` holds the
writing jobs (ingest, merge, train, report, refresh).
"""
