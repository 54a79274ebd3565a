"""Approximate aggregations using mergeable sketches, which stay bounded for any group size."""
