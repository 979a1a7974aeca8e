"""Runnable jobs.  Each takes ``(spark, root)``, where ``root`` is the folder holding
the landed tables (``<root>/<table>.parquet``), and returns the result DataFrame.

Jobs that the data team runs for their side effects (archives, quarantines, upsert
tables, CSV exports) write them under a fresh folder in the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
