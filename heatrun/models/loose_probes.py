"""Score outdoor readings for loose-probe faults, where a probe reads lower than its neighbours."""

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.readings import median_of_sorted, row_mean
from heatrun.functions.sql import aggregate, inline_rows, text, with_columns
from heatrun.models.folds import FOLD_EXPR, N_FOLDS, to_sql_array, sum_out_of_fold
from heatrun.operators.intervals import flag_faults, with_second_of_day
from heatrun.rig import MIDDLE_READINGS, SAMPLE_KEY, SPECIMENS

_FEATURES = ("against_connectors", "against_middles")
# Number of log2-scaled deviation bins on each side of zero. There is also a zero bin and one for missing values.
_BINS_PER_SIDE = 7
_N_BINS = 2 * _BINS_PER_SIDE + 2
# Pseudo-count that smooths each bin towards the overall fault rate.
_PRIOR_WEIGHT = 5.0


def score_loose_probes(samples: DataFrame, faults: DataFrame) -> DataFrame:
    """Return the manual ``is_fault`` label and an out-of-fold ``score`` for each mid-conductor reading.

    The model is naive Bayes, trained on other runs' labels, with two features: the deviation of the reading's
    excess over its own connectors from the other specimens' excess, and its deviation from the other
    mid-conductor readings. Training only counts rows, so it takes one pass and is deterministic.
    """
    labelled_df = flag_faults(
        with_second_of_day(samples),
        faults.where("handling = 'mask'"),
        samples,
        MIDDLE_READINGS,
    )
    features_df = _bin_readings(labelled_df)
    # The collected counts are bounded by folds x two labels x the bins of both features.
    counts = np.zeros((N_FOLDS, len(_FEATURES), _N_BINS, 2))
    for fold, is_fault, *bins, n in aggregate(
        features_df, ["fold", "is_fault", *_FEATURES], {"n": "count(1)"}
    ).collect():
        counts[fold, range(len(_FEATURES)), bins, int(is_fault)] += n

    train_counts = sum_out_of_fold(counts)
    class_counts = train_counts.sum(axis=2, keepdims=True) + 0.5
    smoothed_counts = train_counts + _PRIOR_WEIGHT * class_counts / class_counts.sum(
        axis=3, keepdims=True
    )
    # Each feature's log odds include the prior, which must be counted only once in their sum.
    log_odds = _log_odds(smoothed_counts) - _log_odds(class_counts) * (
        1 - 1 / len(_FEATURES)
    )
    logit_expr = " + ".join(
        f"{to_sql_array(log_odds[:, i])}[fold][{name}]"
        for i, name in enumerate(_FEATURES)
    )
    return features_df.selectExpr(
        *SAMPLE_KEY, "channel", "is_fault", f"1 / (1 + exp(-({logit_expr}))) AS score"
    )


def _bin_readings(df: DataFrame) -> DataFrame:
    excess_exprs = {
        f"{name}_excess": f"{name}_middle - {row_mean([f'{name}_left', f'{name}_right'])}"
        for name in SPECIMENS
    }
    df = with_columns(df, excess_exprs)
    df = with_columns(
        df,
        {
            name: f"sort_array(array_compact(array({', '.join(columns)})))"
            for name, columns in (
                ("excesses", excess_exprs),
                ("middles", MIDDLE_READINGS),
            )
        },
    )
    df = with_columns(
        df,
        {
            "usual_excess": median_of_sorted("excesses"),
            "usual_middle": median_of_sorted("middles"),
            "fold": FOLD_EXPR,
        },
    )
    unpivot_expr = inline_rows(
        {
            "channel": text(f"{name}_middle"),
            "is_fault": f"{name}_middle_masked",
            "against_connectors": f"{name}_excess - usual_excess",
            "against_middles": f"{name}_middle - usual_middle",
        }
        for name in SPECIMENS
    )
    readings_df = df.selectExpr(*SAMPLE_KEY, "fold", unpivot_expr).where(
        "against_middles IS NOT NULL"
    )
    return with_columns(readings_df, {name: _bin_expr(name) for name in _FEATURES})


def _bin_expr(deviation: str) -> str:
    bin_offset = f"signum({deviation}) * floor(least(log2(1 + abs({deviation})), {_BINS_PER_SIDE}))"
    return f"coalesce(try_cast({_BINS_PER_SIDE} + {bin_offset} AS int), {_N_BINS - 1})"


def _log_odds(counts: np.ndarray) -> np.ndarray:
    return np.log(counts[..., 1] / counts[..., 0])
