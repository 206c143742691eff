"""Ready-made jobs: each takes a folder of input tables and returns a DataFrame.

Tables are Parquet files or folders named ``<table>.parquet`` inside that folder.
"""
