"""End-to-end jobs over the service's tables.

Every job takes the session and the folder holding the tables (one Parquet table
per name, see ``shelfwise.sources.tables``) and returns a DataFrame. Jobs that
write (exports, snapshots, models, the log) write under the session's shared
checkpoint folder and return what they wrote, read back from storage.
"""
