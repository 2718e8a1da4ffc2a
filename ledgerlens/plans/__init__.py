"""End-to-end jobs over a folder of tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame; jobs that write outputs put them in a new folder under
the session's shared checkpoint folder and return what they read back.
"""
