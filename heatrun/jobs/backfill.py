"""Backfill a master table when its source files change, for example after ingesting a partially written file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import format_clock
from heatrun.functions.sql import with_columns
from heatrun.operators.logs import clean_logs
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import checkpoint, prepare_lookup_table
from heatrun.rig import FILE_KEY, INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.sources.deliveries import parse_deliveries
from heatrun.sources.log_text import IS_READABLE
from heatrun.sources.master import stored_files
from heatrun.sources.partitions import RevisionTable
from heatrun.sources.tables import MASTER_COLUMNS, MASTER_SCHEMA

log = logging.getLogger(__name__)


def parse_readable_versions(deliveries_df: DataFrame) -> DataFrame:
    """Parse the deliveries and return the readable ones, each with the SHA-256 ``digest`` of its body."""
    return parse_deliveries(
        with_columns(deliveries_df, {"digest": "sha2(body, 256)"})
    ).where(IS_READABLE)


@dataclass(frozen=True)
class RepairableMaster:
    """A stored master table, indexed in file name and line order, that tracks the ingested version of each file."""

    spark: SparkSession
    location: str

    @property
    def samples(self) -> RevisionTable:
        """The table of master rows."""
        return RevisionTable(
            self.spark, f"{self.location}/samples", MASTER_SCHEMA, SAMPLE_KEY
        )

    @property
    def versions(self) -> RevisionTable:
        """The table of file digests recorded at ingestion."""
        schema = f"{RUN_COL} bigint, file_name string, digest string"
        return RevisionTable(self.spark, f"{self.location}/versions", schema, FILE_KEY)

    def take_in(self, files_df: DataFrame) -> int:
        """Upsert one :func:`parse_readable_versions` row per file; return the number of new or changed files.

        Only changed samples are written. Nothing is written if no file is new or has changed.
        """
        changed_df = files_df.join(
            self.versions.current(), [*FILE_KEY, "digest"], "left_anti"
        )
        cleaned = clean_logs(changed_df, keep=["digest"])
        log.info("%d files are new or have changed", cleaned.n_files)
        if cleaned.n_files == 0:
            return 0
        versions_df = cleaned.report().select(*FILE_KEY, "digest")
        # Check both tables: a backfill interrupted before recording its versions still consumed a revision number.
        revisions_df = (
            self.samples.history(versions_df)
            .select("revision")
            .union(self.versions.history().select("revision"))
        )
        revision = revisions_df.selectExpr("coalesce(max(revision) + 1, 0)").first()[0]
        if revision == 0:
            self.samples.append(revision, cleaned.master_rows())
        else:
            existing_df = self.samples.current(runs=versions_df)
            stale_files_df = versions_df.selectExpr(RUN_COL, "file_name AS source_file")
            updated_df = existing_df.join(
                stale_files_df, [RUN_COL, "source_file"], "left_anti"
            ).unionByName(cleaned.master_rows())
            updated_df = checkpoint(_reindex_rows(updated_df))
            deleted_df = existing_df.join(updated_df, list(SAMPLE_KEY), "left_anti")
            self.samples.append(
                revision,
                updated_df.exceptAll(existing_df.select(*MASTER_COLUMNS)),
                superseded=deleted_df,
            )
        self.versions.append(revision, versions_df)
        return cleaned.n_files


def _reindex_rows(df: DataFrame) -> DataFrame:
    """Reindex each run contiguously from 0. Rows within a file are already consecutive."""
    files_df = (
        OrderedTable(stored_files(df), [RUN_COL], ["file_name"])
        .scan(start=earlier("sum", "n_rows"))
        .frame
    )
    shifts_df = prepare_lookup_table(
        files_df.selectExpr(
            RUN_COL, "file_name AS source_file", "start - first_index AS shift"
        )
    )
    shifted_df = with_columns(
        df.join(shifts_df, [RUN_COL, "source_file"]),
        {INDEX_COL: f"{INDEX_COL} + shift"},
    )
    return with_columns(shifted_df, {"clock": format_clock(INDEX_COL)}).select(
        *MASTER_COLUMNS
    )
