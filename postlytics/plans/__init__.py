"""Runnable jobs: each takes a session and the folder holding the tables and returns the
result DataFrame. Batch jobs read Parquet tables; streaming jobs read the message tables as
streams and return the final committed state."""
