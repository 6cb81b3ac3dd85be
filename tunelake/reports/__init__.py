"""Warehouse reports: dashboard, monitoring, listening, catalog and network analytics.

Reports are read-only. They read a model from the warehouse if it is materialized, and otherwise compute it
from the source tables.
"""
