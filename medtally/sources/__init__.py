"""I/O for the inbox, workbooks, the Parquet store, databases and the shared staging directory."""
