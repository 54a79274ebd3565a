"""Incremental merging of a batch's partial results into a warehouse table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tierwise.operators.joins import filter_by_batch_keys
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import TableChange, Warehouse, upsert


def build_upsert(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    skip_unchanged: bool = False,
) -> TableChange:
    """Build an upsert that merges a batch, which has one row per key, with the existing rows.

    ``combine`` reduces rows to one per key. Keys outside the batch are not rewritten, and if the
    batch is small they are not shuffled either. Set ``skip_unchanged`` when the batch may repeat
    existing data, to avoid rewriting rows that the merge leaves unchanged.
    """
    if table in warehouse:
        incoming = materialize(batch)
        existing = warehouse.read(
            table, narrow=lambda df: filter_by_batch_keys(df, incoming, key)
        )
        if skip_unchanged:
            existing = materialize(existing)
        batch = combine(incoming.unionByName(existing))
        if skip_unchanged:
            batch = batch.join(existing, batch.columns, "left_anti")
    return upsert(table, batch, key)
