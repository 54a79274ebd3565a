"""Mine hard negatives for contrastive training.

A useful negative scores close to its paired positive, but not so close that it is likely a
mislabelled positive. Each anchor's positives are therefore found first, and each one defines a
score window for its negatives. Both searches use the same inverted multi-index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tierwise.llm.multi_index import CENTROIDS, SAMPLE_ROWS, MultiIndex, ScoreWindows
from tierwise.llm.tasks import ResultTable, broadcasting
from tierwise.llm.vectors import BLOCK_ROWS, LONG, Vectors, iter_blocks
from tierwise.sources.scratch import scratch_scope

POSITIVES = 5
NEGATIVES = 10
WINDOW_PERCENT = (30, 90)

_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long,"
    " positive_score long, negative_score long"
)


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    centroids: int = CENTROIDS,
    sample_rows: int = SAMPLE_ROWS,
    block_anchors: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with a ``rank`` and scores.

    Both inputs have the output schema of :func:`tierwise.llm.vectors.quantize`, with a ``label``.
    Rows are ranked by their integer inner product with the anchor, and ties go to the lower id. An
    anchor's positives are its top ``positives`` rows with the same label. Each is paired with the
    top ``negatives`` rows with other labels whose score lies within ``window_percent`` of its own
    (inclusive), ranked from 1. A positive with no such rows, e.g. one that scores below 0, produces
    no triples.

    The result is exact. Every row is indexed; sampling (at most ``sample_rows`` rows) is used only
    to fit the two codebooks of size ``centroids``. A score that overflows a long fails the job.

    Rows with a null label are excluded, and an anchor is never matched to a row with its own id.
    Missing vector components count as zero. Duplicate rows count separately. Either input may be
    empty, and other columns are ignored. At most ``block_anchors`` anchors are broadcast at a time,
    fewer for very high-dimensional vectors; each block scans the index twice.
    """
    if min(positives, negatives, centroids, sample_rows, block_anchors) < 1:
        raise ValueError("Counts and sizes must be positive")
    if not 0 <= window_percent[0] < window_percent[1] <= 100:
        raise ValueError("The window must rise within 0 to 100 percent")
    spark = anchors.sparkSession
    results = ResultTable(spark, _RESULT_SCHEMA)
    with scratch_scope():
        index = MultiIndex.build(_filter_labelled(vectors), centroids, sample_rows)
        for block in iter_blocks(_filter_labelled(anchors), block_anchors):
            queries, labels = Vectors.of(block, index.codebooks.width), block["label"]
            bounds = (np.full((len(block), 1), bound) for bound in (LONG.min, LONG.max))
            with broadcasting(
                spark, ScoreWindows(queries, labels, True, *bounds, positives)
            ) as positive_windows:
                positive_pairs = index.search(positive_windows).toArrow()
            bounds = _compute_window_bounds(
                positive_pairs, (len(block), positives), window_percent
            )
            with broadcasting(
                spark, ScoreWindows(queries, labels, False, *bounds, negatives)
            ) as negative_windows:
                results.add(
                    _build_triples(
                        index.search(negative_windows), positive_pairs, queries.ids
                    )
                )
    return results.read()


def _filter_labelled(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", "label", "vector").where(col("label").isNotNull())


def _compute_window_bounds(
    positive_pairs: pa.Table, shape: tuple[int, int], percent: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score bounds per anchor and positive rank. Missing positives get empty windows."""
    lows = np.full(shape, LONG.max)
    highs = np.full(shape, LONG.min)
    indices = positive_pairs["query"].to_numpy(), positive_pairs["rank"].to_numpy() - 1
    scores = positive_pairs["score"].to_numpy().astype(object)
    lows[indices], highs[indices] = (scores * percent[0] + 99) // 100, scores * percent[
        1
    ] // 100
    return lows, highs


def _build_triples(
    matches_df: DataFrame, positive_pairs: pa.Table, anchor_ids: np.ndarray
) -> DataFrame:
    """Join each negative to the anchor and positive of its window.

    The number of windows per block is bounded, so they are safe to broadcast.
    """
    windows = {
        "query": positive_pairs["query"],
        "window": positive_pairs["rank"].to_numpy() - 1,
        "anchor_id": anchor_ids[positive_pairs["query"].to_numpy()],
        "positive_id": positive_pairs["vec_id"],
        "positive_score": positive_pairs["score"],
    }
    windows_df = broadcast(matches_df.sparkSession.createDataFrame(pa.table(windows)))
    negatives_df = matches_df.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return negatives_df.join(windows_df, ["query", "window"])
