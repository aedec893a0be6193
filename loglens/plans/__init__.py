"""Whole jobs over a folder of tables.  Each function takes the session and the
folder holding the tables (``<folder>/<table>.parquet``) and returns its result as a
DataFrame; jobs that persist results write them under the session's work folder."""
