"""Jobs that write data: loads, request processing, daily billing, incremental merges, report runs.

Each job writes to the warehouse in ``output_dir``, or by default to a new one in the shared
checkpoint directory, and returns its result as read back from there. Jobs update their tables
atomically and are idempotent: rerunning after an interruption or a success creates no duplicates.
"""
