"""List and read the files in run folders using Spark's built-in file source.

Run folders are given as a root with one ``series_id=<n>`` folder per run, or as a DataFrame of ``(series_id, folder)``.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from copy import copy
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, text, with_columns
from heatrun.operators.sizing import (
    broadcast_if_small,
    prepare_lookup_table,
    checkpoint_with_metrics,
)
from heatrun.rig import FILE_KEY, RUN_COL
from heatrun.settings import broadcast_rows, overridden, get_task_count
from heatrun.sources.shared import (
    copy_file,
    exists,
    hidden_files,
    list_input_files,
    escape_glob,
    create_workspace,
    qualify_path,
)

FILE_VERSION_COLUMNS = ("path", "size_bytes", "modified_at")

# Loggers do not write checksum files, and the checksum lookup fails for local file names that contain a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_HASHES_PER_SLOT = 256
_RUN_FOLDER_PATTERN = text(rf"\A{RUN_COL}=(-?[0-9]+)\z")
_FILE_VERSION_EXPRS = (
    "path",
    "length AS size_bytes",
    "modificationTime AS modified_at",
)


def decode_path_uri(uri: str) -> str:
    """Return a SQL expression that converts the URL-encoded URI of a scanned file to the ``path`` used in listings."""
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([^:/]+):///', '$1:/')"


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager:
    """Lower the file open cost so scans started in this context pack about 1,000 small files per task instead of 32."""
    return overridden(spark, {"spark.sql.files.openCostInBytes": 128 * 1024})


class RunFolders:
    """The files matching the glob ``names`` in a set of run folders. The folders are listed once, in parallel."""

    def __init__(self, spark: SparkSession, folders: str | DataFrame, names: str = "*"):
        self.spark = spark
        self._names = names
        self._runs = None
        self._is_named = "true"
        if isinstance(folders, DataFrame):
            folder_rows = (
                folders.selectExpr(f"bigint({RUN_COL})", "folder")
                .distinct()
                .toLocalIterator()
            )
            runs = [
                (run_id, qualify_path(spark, folder))
                for run_id, folder in folder_rows
                if exists(spark, folder)
            ]
            self._runs = prepare_lookup_table(
                spark.createDataFrame(
                    runs, f"{RUN_COL} bigint, folder string"
                ).distinct()
            )
            self._roots = sorted({folder for _, folder in runs})
        elif exists(spark, folders):
            self._roots = [qualify_path(spark, folders)]
        else:
            raise FileNotFoundError(f"There are no run folders at {folders}")

    @classmethod
    def of(
        cls, spark: SparkSession, folders: str | DataFrame | Self, names: str
    ) -> Self:
        """Select files by exact name, or by suffix if ``names`` starts with ``*``.

        If ``folders`` is already an instance, its listing is filtered instead of listing the folders again.
        """
        if not isinstance(folders, cls):
            return cls(spark, folders, names)
        name_filter = (
            f"endswith({{}}, {text(names[1:])})"
            if names.startswith("*")
            else f"{{}} = {text(names)}"
        )
        subset = copy(folders)
        subset._names, subset._is_named = names, name_filter.format("file_name")
        subset._files = folders._files.where(name_filter.format("_metadata.file_name"))
        return subset

    def scan(
        self, file_format: str, paths: Sequence[str] | None = None, **options: str
    ) -> DataFrame:
        """Load the non-empty, non-hidden files with a Spark reader, optionally restricted to ``paths``."""
        reader = self.spark.read.options(
            pathGlobFilter=self._names, recursiveFileLookup=True, **_NO_CHECKSUM_OPTIONS
        )
        with overridden(
            self.spark, {_LISTING_PARALLELISM_KEY: get_task_count(self.spark)}
        ):
            return reader.load(
                [escape_glob(path) for path in paths or self._roots],
                file_format,
                **options,
            )

    def by_size(
        self, listing: DataFrame, max_bytes: int
    ) -> tuple[DataFrame, list[str]]:
        """Return the listed files of at most ``max_bytes`` with their ``body``, and the paths of the larger files.

        Empty and hidden files are excluded from both.
        """
        listing = prepare_lookup_table(listing)
        is_small = f"_metadata.file_size <= {max_bytes}"
        small_df = (
            self._files.where(is_small)
            .selectExpr("path", "content AS body")
            .join(listing, "path")
        )
        large_df = (
            self._files.where(f"NOT {is_small}")
            .select("path")
            .join(listing, "path", "left_semi")
        )
        return small_df, [path for (path,) in large_df.collect()]

    def listing(self) -> DataFrame:
        """List each file's ``series_id``, ``file_name``, ``path`` and ``hidden`` from Spark's index, without a scan.

        The index includes empty files but not ``hidden`` ones (names starting with ``_`` or ``.``), which are listed
        separately.
        """
        files = list_input_files(self._files).selectExpr(
            f"{decode_path_uri('value')} AS path", "false AS hidden"
        )
        subfolder_glob = f"{RUN_COL}=*" if self._runs is None else None
        if paths := [
            (path,)
            for root in self._roots
            for path in hidden_files(self.spark, root, subfolder_glob, self._names)
        ]:
            hidden_df = self.spark.createDataFrame(paths, "path string").join(
                files, "path", "left_anti"
            )
            files = files.union(hidden_df.selectExpr("path", "true"))
        return self._located(files).where(self._is_named)

    def changed_since(self, bound: datetime, retries: DataFrame) -> DataFrame:
        """List the non-empty, non-hidden files that were modified after ``bound`` or are due for a retry.

        ``retries`` contains files as returned by :meth:`read`. Those whose size and modification time are unchanged
        are excluded.
        """
        is_recent = f"_metadata.file_modification_time > timestamp_seconds({int(bound.timestamp())})"
        files = self._files.where(
            f"{is_recent} OR {self._may_be_among(retries, retries.count())}"
        )
        files = files.selectExpr(*_FILE_VERSION_EXPRS).join(
            retries, list(FILE_VERSION_COLUMNS), "left_anti"
        )
        return self._located(files.selectExpr("path", "false AS hidden"))

    def read(self, listing: DataFrame | None = None, opened: str = "true") -> DataFrame:
        """Read all files, or only those in ``listing``, adding ``size_bytes``, ``modified_at`` and the binary ``body``.

        Files that are empty, no longer exist or fail the SQL predicate ``opened`` get an empty body and a null size
        and modification time. Each file must fit in a task's memory.
        """
        count_exprs = {
            "n_opened": f"count_if({opened})",
            "n_hidden": f"count_if(({opened}) AND hidden)",
        }
        files, metrics = checkpoint_with_metrics(
            self.listing() if listing is None else listing, **count_exprs
        )
        selected_df = files.where(opened)
        bodies = (
            self._files
            if listing is None
            else self._files.where(self._may_be_among(selected_df, metrics["n_opened"]))
        )
        bodies = bodies.selectExpr(*_FILE_VERSION_EXPRS, "content AS body")
        if metrics["n_hidden"]:
            bodies = bodies.union(
                self._read_hidden(selected_df.where("hidden")).selectExpr(
                    *_FILE_VERSION_EXPRS, "content"
                )
            )
        matched_df = bodies.join(
            broadcast_if_small(selected_df, metrics["n_opened"]), "path"
        )
        unmatched_df = with_columns(
            files.join(matched_df.select("path"), "path", "left_anti"),
            {"body": "binary('')"},
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
            "hidden"
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self.scan("binaryFile", ignoreMissingFiles="true")

    def _may_be_among(self, files: DataFrame, n_files: int) -> str:
        """Build a predicate that prunes a scan to ``files``, or matches everything if there are too many to inline.

        The path hashes are packed into the slots of one binary literal. In an IN list, each hash would be a separate
        expression node for the planner to visit.
        """
        if not n_files or n_files > broadcast_rows(self.spark):
            return "true" if n_files else "false"
        n_slots = n_files // _HASHES_PER_SLOT + 1
        slot_expr = f"pmod(xxhash64({{}}), {n_slots})".format
        hex_hash_expr = "lpad(hex(xxhash64({})), 16, '0')".format
        hashes = files.selectExpr(
            f"{slot_expr('path')} AS slot", f"{hex_hash_expr('path')} AS digits"
        )
        slots = dict(
            aggregate(
                hashes, ["slot"], {"digits": "concat_ws('', collect_list(digits))"}
            ).collect()
        )
        width = max(map(len, slots.values())) // 2
        path = decode_path_uri("_metadata.file_path")
        hash_table = "".join(
            slots.get(slot, "").ljust(2 * width, "0") for slot in range(n_slots)
        )
        return f"contains(substr(X'{hash_table}', int({slot_expr(path)}) * {width} + 1, {width}), unhex({hex_hash_expr(path)}))"

    def _located(self, files: DataFrame) -> DataFrame:
        """Keep the rows whose ``path`` is directly inside a run folder, and add ``series_id`` and ``file_name``."""
        files = with_columns(files, {"file_name": "substring_index(path, '/', -1)"})
        files = with_columns(
            files, {"folder": "left(path, length(path) - length(file_name) - 1)"}
        )
        if self._runs is not None:
            return files.join(self._runs, "folder").drop("folder")
        relative_folder = f"substr(folder, {len(self._roots[0].rstrip('/')) + 2})"
        run_id_expr = f"try_cast(regexp_extract({relative_folder}, {_RUN_FOLDER_PATTERN}) AS bigint)"
        return (
            with_columns(files, {RUN_COL: run_id_expr})
            .where(f"{RUN_COL} IS NOT NULL")
            .drop("folder")
        )

    def _read_hidden(self, files: DataFrame) -> DataFrame:
        """Read hidden files by first copying them to non-hidden names, since Spark's readers skip them."""
        staging_dir = create_workspace(self.spark, "hidden-files")
        copies = files.selectExpr("path", "sha2(path, 256) AS copy").distinct()
        for path, copy_name in copies.toLocalIterator():
            copy_file(self.spark, path, f"{staging_dir}/{copy_name}")
        bodies = self.spark.read.load(staging_dir, "binaryFile")
        return bodies.selectExpr("_metadata.file_name AS copy", "* EXCEPT (path)").join(
            copies, "copy"
        )


def read_files(
    spark: SparkSession, folders: str | DataFrame, names: str = "*"
) -> DataFrame:
    """Return ``series_id``, ``file_name`` and the binary ``body`` of each run folder file that matches a glob."""
    return RunFolders(spark, folders, names).read().select(*FILE_KEY, "body")
