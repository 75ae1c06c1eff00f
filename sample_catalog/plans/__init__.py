"""Named jobs over a folder of catalog tables.

Each function takes a SparkSession and the folder holding the tables
(``records.parquet``, ``dictionary.parquet`` and so on) and returns the
job's result as a DataFrame.  They wire the readers to the operators with the
catalog's default conventions.
"""
