"""Reusable DataFrame transformations.

These operators are designed to tolerate skew on any key: facts are aggregated before joins, and
window functions run only over partitions of bounded size.
"""
