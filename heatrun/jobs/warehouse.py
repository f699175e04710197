"""Load master rows into the warehouse, a catalog table in which every row is tagged with its load ID."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heatrun.functions.sql import aggregate, floor_div, text, with_columns
from heatrun.jobs.ingest import ingest_folders
from heatrun.operators.channels import nullify_non_finite
from heatrun.operators.sizing import (
    broadcast_if_small,
    checkpoint_with_metrics,
    materialize_with_metrics,
)
from heatrun.rig import CHANNELS, INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.settings import broadcast_rows
from heatrun.sources.bucketed import BucketedTable, quote_identifier
from heatrun.sources.master import MasterStore
from heatrun.sources.outputs import write_version
from heatrun.sources.partitions import BUCKET_COL
from heatrun.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

VALUES = (*CHANNELS, "source_file", "clock")

# Samples are compared as bitmaps, with 64 consecutive sample indexes per 64-bit word.
_WORD = {
    "word_run": RUN_COL,
    "word_no": floor_div(INDEX_COL, 64),
    "word_file": "source_file",
}
_BIT = f"shiftleft(1L, int(pmod({INDEX_COL}, 64)))"


class LoadResult(NamedTuple):
    """The ID and row count of a completed load."""

    load_id: int
    n_rows: int


def create_warehouse(spark: SparkSession, table: str, location: str) -> None:
    """Create an empty warehouse table, partitioned by run bucket so that a merge rewrites only affected partitions."""
    BucketedTable.create(spark, table, SCHEMAS["warehouse_temps"], location)


def append_rows(rows: DataFrame, table: str, location: str | None = None) -> int:
    """Append by column name and return the row count. Create the table if needed, at ``location`` if given."""
    if bucketed_table := BucketedTable.find(rows.sparkSession, table):
        rows = bucketed_table.placed(rows)
    observation = Observation()
    writer = rows.observe(observation, F.expr("count(1) AS n")).write.mode("append")
    if (catalog := rows.sparkSession.catalog).tableExists(table):
        writer = writer.partitionBy(
            [column.name for column in catalog.listColumns(table) if column.isPartition]
        )
    elif location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return observation.get["n"]


def load_master(
    master: DataFrame, table: str, location: str | None = None
) -> LoadResult:
    """Append all master rows to the table as a new load, without overwriting or merging existing rows."""
    load_id = _get_next_load_id(master.sparkSession, table)
    result = LoadResult(
        load_id, append_rows(_add_load_metadata(master, load_id), table, location)
    )
    log.info("Loaded %d rows into %s as load %d", result.n_rows, table, result.load_id)
    return result


def count_load_rows(spark: SparkSession, table: str, load_id: int) -> DataFrame:
    """Return per-run counts for a load: ``rows_before``, ``rows_appended``, ``rows_after`` and distinct ``n_samples``.

    Distinct samples are counted with bitmaps, so a task holds one entry per 64-bit word instead of one per sample.
    """
    rows = spark.table(table).selectExpr(
        RUN_COL, INDEX_COL, "load_id", f"{floor_div(INDEX_COL, 64)} AS word_no"
    )
    # Rows with a null index share one bitmap word and count as a single sample.
    word_aggs = {
        "copies": "count(1)",
        "appended": f"count_if(load_id = {load_id})",
        "bits": f"bit_or(nvl({_BIT}, 1L))",
    }
    return aggregate(
        aggregate(rows, [RUN_COL, "word_no"], word_aggs),
        [RUN_COL],
        {
            "rows_before": "sum(copies - appended)",
            "rows_appended": "sum(appended)",
            "rows_after": "sum(copies)",
            "n_samples": "sum(bit_count(bits))",
        },
    )


def load_missing(
    master: DataFrame, table: str, location: str | None = None
) -> LoadResult:
    """Append the master rows missing from the table as a new load, matching on run, index and source file.

    Readings are not compared, and non-finite readings are loaded as null. Nothing is written if no rows are
    missing.
    """
    spark = master.sparkSession
    if spark.catalog.tableExists(table):
        new_df, maybe_stored_df = _split_new_and_maybe_stored(
            master, spark.table(table)
        )
        unmatched_df, n_words = _find_unmatched_rows(
            maybe_stored_df, spark.table(table)
        )
        if not n_words and new_df.isEmpty():
            log.info("%s lacks no row of the master", table)
            return LoadResult(_get_next_load_id(spark, table), 0)
        master = new_df.union(unmatched_df)
    return load_master(nullify_non_finite(master), table, location)


def ingest_and_load(
    spark: SparkSession, folders: str | DataFrame, master_location: str, table: str
) -> LoadResult:
    """Ingest logs not yet in the ledger, then load rows not yet in the warehouse. Rerun to resume an interrupted job."""
    ingest_folders(spark, folders, master_location, trust_ledger=True)
    return load_missing(MasterStore(spark, master_location).read(), table)


def get_latest_samples(spark: SparkSession, table: str) -> DataFrame:
    """Return the full row from the latest load of each sample, with ``n_loads`` and ``n_copies``."""
    return _deduplicate_by_latest_load(spark.table(table))


def merge_master(
    master: DataFrame, table: str, versions_location: str, whole: bool = False
) -> DataFrame:
    """Upsert the master into the table, leaving one row per sample, and return those rows with their ``outcome``.

    The merged rows are written to a new folder under ``versions_location`` and then committed in a single statement,
    so an interrupted merge leaves the current samples either all old or all new. Unchanged rows keep their load
    metadata, and a merge with no changes writes nothing.

    An unpartitioned table is fully rewritten. For a table from :func:`create_warehouse`, only the buckets containing
    the master's runs are read and returned (all buckets if ``whole`` is set), and only changed buckets are rewritten.
    A second statement drops their old rows. Until then, those rows count as earlier loads, which the next merge
    cleans up.
    """
    spark = master.sparkSession
    bucketed_table = BucketedTable.find(spark, table)
    stored_df = spark.table(table)
    if not bucketed_table and any(
        column.isBucket or column.isPartition
        for column in spark.catalog.listColumns(table)
    ):
        raise ValueError(
            f"{table} can only be merged if it is plain or was made by create_warehouse"
        )
    if bucketed_table and not whole:
        stored_df = stored_df.where(
            F.col(BUCKET_COL).isin(bucketed_table.buckets_of(master))
        )
    merged_df = _merge_samples(
        _deduplicate_by_latest_load(stored_df),
        _add_load_metadata(nullify_non_finite(master), _get_next_load_id(spark, table)),
    )
    merged_df, metrics = materialize_with_metrics(
        merged_df, changes="count_if(changed)"
    )
    output_df = merged_df.drop("outcome", "changed")
    if metrics["changes"] and bucketed_table:
        changed_buckets = bucketed_table.buckets_of(merged_df.where("changed"))
        generation = bucketed_table.add_generation(
            output_df, changed_buckets, versions_location
        )
        bucketed_table.drop_before(generation, changed_buckets)
    elif metrics["changes"]:
        version_path = write_version(
            spark, output_df.write.format("parquet"), versions_location
        )
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} SET LOCATION {text(version_path)}"
        )
    return merged_df.drop("changed")


def _split_new_and_maybe_stored(
    master: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the master into rows that are definitely new and rows that need an exact comparison with the table.

    Each stored bitmap word sets one bit in a Bloom filter small enough to broadcast, so a large backlog is loaded
    without a shuffle. The filter is skipped if it is at least half full, because it would prune too few rows.
    """
    n_slots = broadcast_rows(master.sparkSession)
    word_hash = f"xxhash64(bigint({RUN_COL}), {_WORD['word_no']})"
    slot = f"pmod(shiftright({word_hash}, 6), {max(n_slots, 1)})"
    bit = f"shiftleft(1L, int({word_hash} & 63))"
    bloom_df = aggregate(
        stored_df.selectExpr(f"{slot} AS slot", f"{bit} AS bits"),
        ["slot"],
        {"bits": "bit_or(bits)"},
    )
    bloom_df, metrics = checkpoint_with_metrics(
        bloom_df, n_bits="coalesce(sum(bit_count(bits)), 0)"
    )
    if metrics["n_bits"] >= 32 * n_slots:
        return master.limit(0), master
    joined_df = master.where(f"{INDEX_COL} IS NOT NULL").join(
        F.broadcast(bloom_df), F.expr(f"{slot} = slot"), "left"
    )
    is_new = f"coalesce(bits, 0) & {bit} = 0"
    return joined_df.where(is_new).drop(*bloom_df.columns), joined_df.where(
        f"NOT ({is_new})"
    ).drop(*bloom_df.columns)


def _find_unmatched_rows(
    master: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, int]:
    """Anti-join the master with the table using bitmaps. Return the unmatched rows and their bitmap word count."""
    key_exprs = [f"{expr} AS {name}" for name, expr in _WORD.items()]
    union_df = master.selectExpr(*key_exprs, f"{_BIT} AS ours", "0L AS theirs").union(
        stored_df.selectExpr(*key_exprs, "0L", _BIT)
    )
    missing_bits = aggregate(
        union_df, list(_WORD), {"lacking": "bit_or(ours) & ~bit_or(theirs)"}
    ).where("lacking != 0")
    missing_bits, metrics = checkpoint_with_metrics(missing_bits)
    join_condition = F.expr(
        " AND ".join(f"{expr} <=> {name}" for name, expr in _WORD.items())
    )
    unmatched_df = master.join(
        broadcast_if_small(missing_bits, metrics["n"]), join_condition
    ).where(f"lacking & {_BIT} != 0")
    return unmatched_df.drop(*_WORD, "lacking"), metrics["n"]


def _deduplicate_by_latest_load(stored_df: DataFrame) -> DataFrame:
    # Duplicates within a load are identical. Pre-aggregate them to avoid skew from frequently retried samples.
    loads = aggregate(
        nullify_non_finite(stored_df),
        [*SAMPLE_KEY, *VALUES, "load_id", "loaded_at"],
        {"copies": "count(1)"},
    )
    latest = f"max_by(struct({', '.join(VALUES)}, load_id, loaded_at), struct(loaded_at, load_id))"
    samples = aggregate(
        loads,
        SAMPLE_KEY,
        {"latest": latest, "n_loads": "count(1)", "n_copies": "sum(copies)"},
    )
    return samples.select(*SAMPLE_KEY, "latest.*", "n_loads", "n_copies")


def _merge_samples(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per sample with its merge ``outcome`` and a ``changed`` flag for whether it must be written."""
    select_exprs = (
        *SAMPLE_KEY,
        f"struct({', '.join(VALUES)}) AS content",
        "struct(load_id, loaded_at) AS load",
    )
    old_df = current_df.selectExpr(*select_exprs, "n_copies").alias("old")
    new_df = incoming_df.selectExpr(*select_exprs).alias("new")
    merged_df = old_df.join(new_df, list(SAMPLE_KEY), "full").selectExpr(
        *SAMPLE_KEY,
        "coalesce(new.content, old.content) AS content",
        "if(new.content IS NULL OR new.content <=> old.content, old.load, new.load) AS load",
        "old.load.loaded_at AS replaces_at",
        "CASE WHEN old.content IS NULL THEN 'inserted' WHEN new.content IS NULL THEN 'retained' "
        "WHEN new.content <=> old.content THEN 'unchanged' ELSE 'updated' END AS outcome",
        "n_copies > 1 OR new.content IS NOT NULL AND NOT new.content <=> old.content AS changed",
    )
    # An update must sort after the row it replaces, even if clock skew gave that row a future timestamp.
    loaded_at = "greatest(load.loaded_at, replaces_at) AS loaded_at"
    return merged_df.selectExpr(
        *SAMPLE_KEY, "content.*", "load.load_id", loaded_at, "outcome", "changed"
    )


def _add_load_metadata(master: DataFrame, load_id: int) -> DataFrame:
    return with_columns(
        master, {"load_id": f"{load_id}L", "loaded_at": "localtimestamp()"}
    )


def _get_next_load_id(spark: SparkSession, table: str) -> int:
    if not spark.catalog.tableExists(table):
        return 1
    return spark.table(table).selectExpr("coalesce(max(load_id), 0) + 1").first()[0]
