"""Entry points for running each job on a folder of Parquet tables.

Each query is a function of ``(spark, data_dir)``, where ``data_dir`` is a store: ``<table>.parquet`` for the
tables in ``medtally.tables``, plus any data added by later loads. Queries never modify that folder. Those that
write use a copy of the store in the cluster's shared folder, and read their results back from the copy.
"""
