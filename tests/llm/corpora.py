"""Helpers for building small test corpora. All text is synthetic."""

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = ("an", "er", "th", "ou", "ing", "é", "ß", "re", "ti", "ble", "on", "ça")

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "original",
    "Size",
    "shard",
    "key",
    "kept",
    "body",
    "row_key",
    "text_no",
    "secrets",
    "odd.name",
)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n)).capitalize() + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), n_edits):
        parts[index] = " ".join(words(rng, rng.randint(0, 2)))
    return " ".join(parts)


def table(spark, rows, n_partitions=3, **types):
    columns = list(zip(*rows)) or [[] for _ in types]
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(types.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(n_partitions)


def documents(spark, rows, n_partitions=3):
    """Build a ``(doc_id, text)`` DataFrame with extra columns whose names collide with the operators' columns."""
    frame = table(spark, list(rows), n_partitions, doc_id="int64", text="string")
    return frame.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def embeddings(spark, rows):
    """Build a ``(vec_id, embedding, label)`` DataFrame with extra columns whose names collide with the operators' columns."""
    frame = table(
        spark,
        list(rows),
        vec_id="int64",
        embedding=pa.list_(pa.float32()),
        label="int32",
    )
    conflicting_names = (
        "original",
        "vector",
        "id",
        "block",
        "Code",
        "error",
        "rank",
        "odd.name",
    )
    return frame.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in conflicting_names)
    )


def quantise_vector(vector, dim):
    """Quantise a vector to integers, zero-padded to ``dim``. Return None if it is null or has null or non-finite values."""
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector] + [0] * (dim - len(vector))


def read_stored_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()


def get_executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def is_native_plan(frame) -> bool:
    return not any(
        keyword in get_executed_plan(frame) for keyword in ("Python", "Pandas", "Arrow")
    )
