"""Heating rates computed over multiple passes of outlier masking and smoothing.

Spark collects and sorts a rolling median's window frame for every row and channel. For multiple passes and
channels it is cheaper to run one vectorised kernel per block, which reuses the blocks' existing shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import quote_identifier, quote_identifiers
from heatrun.operators.kernels import Arrays, apply_per_group
from heatrun.operators.outliers import OutlierRule
from heatrun.operators.rolling import WindowFrame
from heatrun.operators.rolling_arrays import gradients, means, medians
from heatrun.operators.timeline import BLOCK, IS_OWNED, Timeline


def rate_profile(
    timeline: Timeline,
    channels: Sequence[str],
    rate_channel: str,
    rule: OutlierRule,
    smoothing: WindowFrame,
    n_passes: int,
) -> DataFrame:
    """Return one row per sample and 1-based ``pass_no``, with the ``channels`` values after that cleaning pass.

    Each pass masks outliers and then takes the rolling mean over ``smoothing``. ``gradient`` is the change in the
    cleaned ``rate_channel`` since the previous row, and ``gradient_smooth`` is its rolling mean over ``smoothing``.
    """
    order_col = timeline.order
    rate_idx = channels.index(rate_channel)
    value_cols = [*channels, "gradient", "gradient_smooth"]

    def run_passes(readings: np.ndarray) -> Iterator[np.ndarray]:
        for _ in range(n_passes):
            is_inlier = (
                np.abs(readings - medians(readings, rule.frame)) < rule.threshold
            )
            readings = means(np.where(is_inlier, readings, np.nan), smoothing)
            rate = gradients(readings[rate_idx])
            yield np.vstack((readings, rate, means(rate, smoothing)))

    def compute_block_profile(block: Arrays) -> Mapping:
        owned_idx = np.flatnonzero(block[IS_OWNED])
        values = np.hstack(
            [
                pass_result[:, owned_idx]
                for pass_result in run_passes(
                    np.array([block[name] for name in channels])
                )
            ]
        )
        key_arrays = {
            order_col: np.tile(block[order_col][owned_idx], n_passes),
            "pass_no": np.arange(n_passes).repeat(len(owned_idx)) + 1,
        }
        return key_arrays | dict(zip(value_cols, values))

    before, after = (
        n_passes * (median_rows + mean_rows) + mean_rows
        for median_rows, mean_rows in zip(rule.frame, smoothing)
    )
    blocks = timeline.widened(before + 1, after).blocks()
    input_df = blocks.rows.select(
        *quote_identifiers([*blocks.block_key, order_col, IS_OWNED, *channels])
    )
    output_schema = ", ".join(
        [
            f"{quote_identifier(order_col)} bigint",
            "pass_no int",
            *(f"{name} double" for name in quote_identifiers(value_cols)),
        ]
    )
    return apply_per_group(
        input_df, blocks.block_key, order_col, compute_block_profile, output_schema
    ).drop(BLOCK)
