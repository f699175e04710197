"""Single-shuffle duplicate detection for a large number of mostly unique 64-bit keys.

Duplicates within a batch are flagged locally. Only the first occurrence is shuffled under its original key, to match
other batches. The rest are salted to avoid skew, so a hot key sends only one row per batch to its partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatrun.functions.sql import with_columns
from heatrun.llm.batches import changes, mixed

KEY_FIELDS = "key bigint, recurs boolean"


def build_keyed_batch(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch for :func:`filter_duplicate_keys`: ``KEY_FIELDS`` from the unsigned keys, followed by ``columns``."""
    order = np.argsort(keys)
    sorted_duplicate_idx = np.flatnonzero(~changes(keys[order]))
    duplicate_idx = order[sorted_duplicate_idx]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[duplicate_idx] = is_duplicate[order[sorted_duplicate_idx - 1]] = True
    salted_keys = keys.copy()
    salted_keys[duplicate_idx] = (
        mixed(duplicate_idx.astype(np.uint64) ^ np.bitwise_xor.reduce(keys))
        ^ keys[duplicate_idx]
    )
    return pa.record_batch(
        {"key": salted_keys.view(np.int64), "recurs": is_duplicate, **columns}
    )


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose key occurs more than once and drop the ``KEY_FIELDS`` columns."""
    flagged_df = with_columns(
        df, {"recurs": "recurs OR count(1) OVER (PARTITION BY key) > 1"}
    )
    return flagged_df.where("recurs").drop("key", "recurs")
