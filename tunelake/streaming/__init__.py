"""Structured Streaming jobs over the message bus.

Each job provides a ``StreamJob`` class that can consume a live source, and a function with the standard
signature ``(spark, source_dir, warehouse_dir=None)`` that runs it over the archived messages.
"""
