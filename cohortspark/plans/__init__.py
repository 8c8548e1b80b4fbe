"""Jobs: each takes (spark, catalog folder) and returns the result DataFrame.

A job reads the catalog tables of the folder (one Parquet file per table)
and composes operators. Writing results is left to the caller or to the
``write_*`` helpers next to the operators.
"""
