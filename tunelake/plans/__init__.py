"""Batch jobs that load the raw layer and build the warehouse from it.

Modules contain DataFrame transformations and the jobs that connect them to tables. Every job has
the signature ``(spark, source_dir, warehouse_dir=None, **options) -> DataFrame``; see
``tunelake.sources.lake.Lake`` for the two directories.
"""
