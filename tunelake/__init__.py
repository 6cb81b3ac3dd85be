"""PySpark batch, streaming, data quality and machine learning jobs for a music streaming platform."""

__version__ = "0.1.0"
