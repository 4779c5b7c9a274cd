"""Job definitions. Each job takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write files also take an ``output_dir``. For a module ``NAME.py``, ``NAME_sql.py``
contains the DuckDB reference queries that the tests compare the job results against.
"""
