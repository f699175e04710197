"""Cross-fitting: runs are hashed into folds, and each fold is scored by a model trained only on the other folds."""

import numpy as np

from heatrun.functions.sql import double
from heatrun.rig import RUN_COL

N_FOLDS = 16
FOLD_EXPR = f"int(pmod(xxhash64({RUN_COL}), {N_FOLDS}))"


def sum_out_of_fold(fold_sums: np.ndarray) -> np.ndarray:
    """For each fold along the first axis, return the sum over all other folds."""
    return np.stack(
        [
            np.delete(fold_sums, fold, axis=0).sum(axis=0)
            for fold in range(len(fold_sums))
        ]
    )


def to_sql_array(values: np.ndarray) -> str:
    """Format a small array of model parameters as a nested SQL array literal."""
    if values.ndim == 0:
        return double(values)
    return (
        f"array({', '.join(to_sql_array(np.asarray(element)) for element in values)})"
    )
