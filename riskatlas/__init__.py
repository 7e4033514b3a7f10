"""riskatlas: regional risk analytics over incident-count tables, built on Spark DataFrames."""

__version__ = "0.1.0"
