"""Structured Streaming jobs that incrementally update warehouse tables.

Rows may be duplicated or arrive months late. Late data must still be counted, so no job sets a
watermark. Each job reads a :class:`~tierwise.streaming.runner.Feed`, stores its tables and
checkpoint in ``output_dir``, and returns its result after processing all available data. When
restarted with the same directories, it resumes from its checkpoint.
"""
