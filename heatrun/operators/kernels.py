"""Apply NumPy kernels to groups of bounded size, for recurrences that built-in functions cannot express.

Callers must group by block, never by run. A kernel takes and returns ``{column: array}``, with NaN
representing a null double. The grouping keys are prepended to its output.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatrun.functions.sql import quote_identifiers, with_columns
from heatrun.operators.timeline import BLOCK
from heatrun.settings import get_fan_in, get_task_count

Arrays = Mapping[str, np.ndarray]
CHILD_BLOCK = "_child"


def apply_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: str,
    kernel: Callable[[Arrays], Mapping],
    result_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each group, sorted by ``order_by``. ``result_ddl`` is the schema of the kernel's output."""
    schema = _output_schema(frame, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(key, group):
        return _to_table(key, kernel(_to_arrays(group.sort_by(order_by))), arrow_schema)

    return frame.groupBy(*quote_identifiers(keys)).applyInArrow(apply_kernel, schema)


def repartition_across_cores(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy groups, which Spark would otherwise coalesce into one task."""
    return frame.repartition(
        get_task_count(frame.sparkSession), *quote_identifiers(keys)
    )


def apply_per_cogroup(
    frame: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    order_by: str,
    kernel: Callable[[Arrays, Arrays], Mapping],
    result_ddl: str,
) -> DataFrame:
    """Like :func:`apply_per_group`, but also pass the rows of ``other`` that share the group's keys."""
    schema = _output_schema(frame, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(key, group, other_group):
        if group.num_rows == 0:
            return arrow_schema.empty_table()
        return _to_table(
            key,
            kernel(_to_arrays(group.sort_by(order_by)), _to_arrays(other_group)),
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references, since both sides usually derive from the same samples.
    left, right = (
        df.toDF(*df.columns).groupBy(*quote_identifiers(keys)) for df in (frame, other)
    )
    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def assign_parent_blocks(blocks_df: DataFrame) -> DataFrame:
    """Copy ``BLOCK`` to ``CHILD_BLOCK``, then set ``BLOCK`` to a parent ID shared by adjacent blocks."""
    return with_columns(
        blocks_df,
        {
            CHILD_BLOCK: BLOCK,
            BLOCK: f"{BLOCK} div {get_fan_in(blocks_df.sparkSession)}",
        },
    )


def tree_reduce_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    max_blocks: int,
    merge: Callable[[Arrays], Mapping],
    result_ddl: str,
) -> DataFrame:
    """Reduce one row per block to one row per run, using a tree of order-preserving merges with bounded fan-in."""
    while max_blocks > 1:
        blocks_df = apply_per_group(
            assign_parent_blocks(blocks_df),
            [*keys, BLOCK],
            CHILD_BLOCK,
            merge,
            result_ddl,
        )
        max_blocks = math.ceil(max_blocks / get_fan_in(blocks_df.sparkSession))
    return blocks_df


def _output_schema(
    frame: DataFrame, keys: Sequence[str], result_ddl: str
) -> StructType:
    return StructType(
        [*(frame.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    ).toNullable()


def _to_arrays(table: pa.Table) -> Arrays:
    return {name: table[name].to_numpy() for name in table.column_names}


def _to_table(key: Sequence[pa.Scalar], result: Mapping, schema: pa.Schema) -> pa.Table:
    fields = list(schema)[len(key) :]
    values = [
        pa.array(result[field.name], field.type, from_pandas=True) for field in fields
    ]
    return pa.table(
        [*(pa.repeat(key_value, len(values[0])) for key_value in key), *values],
        schema=schema,
    )
