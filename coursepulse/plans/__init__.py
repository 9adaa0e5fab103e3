"""Jobs: read the source tables from a folder and run one analysis each.

Every job takes ``(spark, base)`` where ``base`` holds ``<table>.parquet``
files, and returns a lazy DataFrame (or a small bundle of them).
"""
