"""Spark data pipelines for a creator-subscription platform.

Fans subscribe to creators' paid tiers, are invoiced, and comment on or react to posts. The
subpackages load and validate the platform tables, apply change requests and generate reports.
"""
