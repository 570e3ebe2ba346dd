"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``. Jobs that publish
tables or models write them under the session's store folder (see
``faretrack.session``), namespaced by the data folder.
"""
