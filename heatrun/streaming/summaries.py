"""Stored aggregates that accept arbitrarily late data.

A streaming aggregation would either need a watermark, which drops late rows, or keep every group in state. Instead, each
batch appends partial aggregates through Spark's file sink, and the few partials per group are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate
from heatrun.sources.outputs import read_if_exists


def summarise_values(df: DataFrame) -> DataFrame:
    """Replace the ``values`` array with the count (``n``), sum (``total``) and maximum (``highest``) of its non-null elements."""
    non_empty_df = df.selectExpr(
        "* EXCEPT (values)", "array_compact(values) AS values"
    ).where("size(values) > 0")
    return non_empty_df.selectExpr(
        "* EXCEPT (values)",
        "bigint(size(values)) AS n",
        "aggregate(values, 0D, (total, value) -> total + value) AS total",
        "array_max(values) AS highest",
    )


def read_summary(
    spark: SparkSession, location: str, key_schema: str, mean_col: str, max_col: str
) -> DataFrame:
    """Merge the partial aggregates into ``n``, ``mean_col`` and ``max_col``, grouped by the columns in ``key_schema``."""
    partials_df = read_if_exists(
        spark, location, f"{key_schema}, n bigint, total double, highest double"
    )
    return aggregate(
        partials_df,
        partials_df.columns[:-3],
        {"n": "sum(n)", mean_col: "sum(total) / sum(n)", max_col: "max(highest)"},
    )
