"""Spark jobs for a biobank catalog.

The catalog holds individuals, samples, experiments and the analyses run on
them, plus a listing of the files on disk and logs of changes and hook calls.
Every job in this package is a function from DataFrames to DataFrames: it
declares its plan with the DataFrame API and lets Catalyst choose joins,
pushdowns and shuffles.
"""

from cohortspark.sources.catalog import Catalog

__all__ = ["Catalog"]
