"""A block bootstrap for the mean of correlated samples (Carlstein, 1986)."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    quote_identifier,
    quote_identifiers,
    with_columns,
)
from heatrun.operators.kernels import (
    Arrays,
    apply_per_group,
    tree_reduce_blocks,
    repartition_across_cores,
)
from heatrun.operators.ordered import OrderedTable, scan_group
from heatrun.operators.timeline import BLOCK, POSITION, Timeline

_PARTIAL_SUMS_SCHEMA = "n_batches bigint, total double, n bigint, totals array<double>, sizes array<double>"
# The random draws depend on how batches are partitioned across tasks, so this is not configurable.
_BATCHES_PER_TASK = 512


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    batch_rows: int,
    min_batches: int,
    resamples: int = 1000,
) -> DataFrame:
    """Return ``n_batches``, the ``mean`` and its 95% confidence interval (``low``, ``high``) for each group.

    Non-null values are split into consecutive batches, and each resample draws the same number of batches
    with replacement. Large groups are partitioned across tasks, each of which makes its share of every
    resample's draws. Seeds are derived from the keys, so reruns and task retries give identical results.
    """
    blocks = Timeline(
        df.where(f"{quote_identifier(column)} IS NOT NULL"), keys
    ).blocks()
    batches_df = aggregate(
        with_columns(blocks.owned(), {"batch": f"{POSITION} div {batch_rows}"}),
        [*keys, "batch"],
        {"total": f"sum({quote_identifier(column)})", "n": "count(1)"},
    )
    max_batches = math.ceil(blocks.longest / batch_rows)
    assigned_batches = (
        OrderedTable(batches_df, keys, ["batch"], max_batches)
        .scan(in_group=scan_group("sum", "1L"))
        .where(f"in_group >= {min_batches}")
        .with_columns(
            seed=f"shiftrightunsigned(xxhash64({', '.join(quote_identifiers(keys))}), 1)"
        )
        .with_columns(**{BLOCK: f"batch div {_BATCHES_PER_TASK}"})
    )
    resample_kernel = partial(_resample_batches, resamples, _BATCHES_PER_TASK)
    partial_sums_df = apply_per_group(
        repartition_across_cores(assigned_batches.frame, blocks.block_key),
        blocks.block_key,
        "batch",
        resample_kernel,
        _PARTIAL_SUMS_SCHEMA,
    )
    sums_df = tree_reduce_blocks(
        partial_sums_df,
        keys,
        math.ceil(max_batches / _BATCHES_PER_TASK),
        _merge_partial_sums,
        _PARTIAL_SUMS_SCHEMA,
    )
    means_df = with_columns_evaluated_once(
        sums_df,
        {"means": "sort_array(zip_with(totals, sizes, (total, size) -> total / size))"},
    )
    tail_index = round(0.025 * (resamples - 1))
    return means_df.selectExpr(
        *quote_identifiers(keys),
        "n_batches",
        "total / n AS mean",
        f"means[{tail_index}] AS low",
        f"means[{resamples - 1 - tail_index}] AS high",
    )


def _resample_batches(resamples: int, per_task: int, batches: Arrays) -> Mapping:
    """Draw this task's share of each resample and return the partial sums.

    The number of draws is found by repeatedly bisecting the group, with a binomial split at each level.
    All tasks use the same seed for a given split, so their counts form one multinomial sample without a shuffle.
    """
    seed = int(batches["seed"][0])
    first_batch = int(batches["batch"][0])
    start, stop = 0, int(batches["in_group"][0])
    draw_counts = np.full(resamples, stop)
    while stop - start > per_task:
        middle = start + math.ceil((stop - start) / per_task) // 2 * per_task
        left_counts = np.random.default_rng([seed, start, stop]).binomial(
            draw_counts, (middle - start) / (stop - start)
        )
        start, stop, draw_counts = (
            (start, middle, left_counts)
            if first_batch < middle
            else (middle, stop, draw_counts - left_counts)
        )

    sampled_indices = np.random.default_rng([seed, start, stop]).integers(
        stop - start, size=draw_counts.sum()
    )
    resample_ids = np.repeat(np.arange(resamples), draw_counts)
    return {
        "n_batches": [stop - start],
        "total": [batches["total"].sum()],
        "n": [batches["n"].sum()],
        "totals": [
            np.bincount(resample_ids, batches["total"][sampled_indices], resamples)
        ],
        "sizes": [np.bincount(resample_ids, batches["n"][sampled_indices], resamples)],
    }


def _merge_partial_sums(parts: Arrays) -> Mapping:
    return {
        name: [parts[name].sum()]
        for name in ("n_batches", "total", "n", "totals", "sizes")
    }
