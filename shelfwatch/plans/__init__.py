"""Jobs: each reads the named tables from a folder and returns a DataFrame.

A job takes ``(spark, folder)``; ``folder`` holds one ``<table>.parquet`` per
table. Jobs that write (ingest, exports) take or derive an output location
and return what they wrote, read back.
"""
