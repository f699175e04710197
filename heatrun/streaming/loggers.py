"""Per-minute comparison of two live logger streams."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatrun.functions.sql import floor_div, quote_identifier
from heatrun.operators.alignment import pair_by_position
from heatrun.operators.channels import nullify_non_finite
from heatrun.rig import INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.streaming.runner import POLL_INTERVAL, start_file_sink
from heatrun.streaming.summaries import read_summary

_SAMPLES_PER_MINUTE = 60
_MINUTE_KEY_SCHEMA = f"{RUN_COL} bigint, minute_no bigint, pair_no int"
_SAMPLES_PER_STATE_GROUP = 3600


def compare_live_loggers(
    first: DataFrame,
    second: DataFrame,
    location: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain the mean and maximum absolute difference per run, minute and channel pair.

    Either logger's row may arrive first, with an unbounded delay before the other. A stream-stream join would
    have to retain every row indefinitely; here a row stays in the state store only until it is matched.
    Some rows never match, so the state store is disk-backed.
    """
    channel_pairs = pair_by_position(first, second)
    reading_cols = [
        f"reading_{pair_no}" for pair_no in range(1, len(channel_pairs) + 1)
    ]
    logger_streams = [
        nullify_non_finite(logger_df).selectExpr(
            *SAMPLE_KEY,
            f"{side} AS side",
            *(
                f"{quote_identifier(pair[side])} AS {name}"
                for pair, name in zip(channel_pairs, reading_cols)
            ),
        )
        for side, logger_df in enumerate((first, second))
    ]

    def match_samples(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdf_iter)
        indexes = pdf[INDEX_COL].to_numpy()
        values = pdf[["side", *reading_cols]].to_numpy(float)
        if state.exists:
            buffered_indexes, buffered_values = state.get
            indexes = np.append(np.frombuffer(buffered_indexes, indexes.dtype), indexes)
            values = np.vstack(
                [np.frombuffer(buffered_values).reshape(-1, values.shape[1]), values]
            )
        left_rows = np.flatnonzero(values[:, 0] == 0)
        right_rows = np.flatnonzero(values[:, 0] == 1)
        matched_indexes, left_matches, right_matches = np.intersect1d(
            indexes[left_rows], indexes[right_rows], return_indices=True
        )
        is_unmatched = ~np.isin(indexes, matched_indexes)
        if is_unmatched.any():
            state.update(
                (indexes[is_unmatched].tobytes(), values[is_unmatched].tobytes())
            )
        elif state.exists:
            state.remove()
        differences = np.abs(
            values[right_rows[right_matches], 1:] - values[left_rows[left_matches], 1:]
        )
        if len(matched_indexes):
            yield _aggregate_by_minute(matched_indexes, differences).assign(
                **{RUN_COL: key[0]}
            )

    minute_stats_df = (
        logger_streams[0]
        .unionByName(logger_streams[1])
        .selectExpr(
            "*", f"{floor_div(INDEX_COL, _SAMPLES_PER_STATE_GROUP)} AS state_group"
        )
        .groupBy(RUN_COL, "state_group")
        .applyInPandasWithState(
            match_samples,
            f"{_MINUTE_KEY_SCHEMA}, n bigint, total double, highest double",
            "indexes binary, readings binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start_file_sink(minute_stats_df, location, "comparison", every)


def read_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Read the comparison as of the last completed batch."""
    return read_summary(
        spark,
        f"{location}/comparison",
        _MINUTE_KEY_SCHEMA,
        "avg_abs_difference",
        "max_abs_difference",
    )


def _aggregate_by_minute(indexes: np.ndarray, differences: np.ndarray) -> pd.DataFrame:
    """Aggregate differences by minute. Expects rows sorted by index, one column per channel pair and NaN for missing values."""
    minutes, minute_offsets = np.unique(
        indexes // _SAMPLES_PER_MINUTE, return_index=True
    )
    is_present = ~np.isnan(differences)
    counts = np.add.reduceat(is_present.astype(np.int64), minute_offsets)
    non_empty_cells = counts.nonzero()
    return pd.DataFrame(
        {
            "minute_no": minutes[non_empty_cells[0]],
            "pair_no": (non_empty_cells[1] + 1).astype(np.int32),
            "n": counts[non_empty_cells],
            "total": np.add.reduceat(
                np.where(is_present, differences, 0), minute_offsets
            )[non_empty_cells],
            "highest": np.fmax.reduceat(differences, minute_offsets)[non_empty_cells],
        }
    )
