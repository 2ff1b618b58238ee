"""Structured Streaming jobs.

``start_*`` functions start a checkpointed query from a :class:`stockflow.config.StreamConfig`.
Functions taking ``(spark, data_dir)`` replay all existing input through the same query and
return its stored output. No job sets a watermark, because late rows must never be dropped.
"""
