"""Queries over the raw files in the run folders: inventories, audits and parsed readings."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import format_hours_minutes, add_seconds, seconds_between
from heatrun.functions.file_names import (
    IS_CSV,
    IS_INGEST_CANDIDATE,
    IS_LEGACY_LOG,
    IS_LOG,
)
from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    inline_rows,
    text,
    with_columns,
)
from heatrun.jobs.reviews import LEGACY_PROBES, TIME_HEADER, review_legacy_logs
from heatrun.operators.logs import check_names
from heatrun.operators.ordered import OrderedTable, earlier, scan_following
from heatrun.operators.outliers import (
    SPIKE_RULE,
    array_outlier_count_exprs,
    array_inlier_flags_expr,
)
from heatrun.rig import FILE_KEY, PROBE_GROUPS, RUN_COL
from heatrun.sources.deliveries import (
    parse_timestamped_logs,
    get_latest_deliveries,
    restore_log_folders,
)
from heatrun.sources.folders import RunFolders, read_files
from heatrun.sources.log_text import (
    IS_READABLE,
    explode_data_lines,
    parse_finite_number,
    parse_bodies,
    add_probe_means,
)
from heatrun.sources.master import ledger_names, stored_files
from heatrun.sources.shared import create_workspace
from heatrun.sources.tables import read_raw


def discover_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its ingestion status (ignored, done, misnamed, pending) and queue position."""
    deliveries_df = with_columns(
        read_raw(spark, data_dir, "log_files"), {"size": "bigint(octet_length(body))"}
    )
    files_df = aggregate(
        deliveries_df.drop("body").distinct(),
        FILE_KEY,
        {
            "n_deliveries": "count(1)",
            "size_bytes": "max_by(size, struct(arrived_at, file_id))",
        },
    )
    processed_df = (
        ledger_names(read_raw(spark, data_dir, "processed_logs"))
        .distinct()
        .selectExpr("*", "true AS noted")
    )
    status_expr = (
        f"CASE WHEN NOT {IS_INGEST_CANDIDATE} THEN 'ignored' WHEN noted THEN 'done' "
        f"WHEN NOT {IS_LOG} THEN 'misnamed' ELSE 'pending' END"
    )
    ordered_files = (
        OrderedTable(
            files_df.join(processed_df, list(FILE_KEY), "left"),
            [RUN_COL],
            ["file_name"],
        )
        .with_columns(status=status_expr)
        .scan(ahead=earlier("sum", "bigint(status = 'pending')"))
    )
    return ordered_files.frame.selectExpr(
        *FILE_KEY,
        "status",
        "if(status = 'pending', ahead + 1, NULL) AS queue_no",
        "n_deliveries",
        "size_bytes",
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in the run folders that ingestion rejects, with the reason and first malformed line."""
    folders = RunFolders(
        spark, restore_log_folders(spark, data_dir, IS_INGEST_CANDIDATE)
    )
    validated_df = check_names(
        parse_bodies(folders.read(folders.listing(), opened=IS_LOG))
    )
    return validated_df.where(f"NOT {IS_READABLE}").selectExpr(
        *FILE_KEY, "problem AS reason", "bad_line_no"
    )


def scan_log_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all readable logs in the run folders into long-format probe readings, using each file's own header."""
    logs_df = parse_bodies(
        read_files(spark, restore_log_folders(spark, data_dir, IS_LOG))
    )
    lines_df = explode_data_lines(logs_df.where(IS_READABLE), [*FILE_KEY, "header"])
    cells_df = lines_df.selectExpr("*", "posexplode(header) AS (_column, probe)").where(
        f"probe != {text(TIME_HEADER)}"
    )
    return cells_df.selectExpr(
        RUN_COL,
        "file_name AS source_file",
        "line_no",
        "_column + 1 AS column_no",
        "probe",
        f"{parse_finite_number('get(cells, _column)')} AS reading",
    )


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data lines in readable CSV files per file, per run and in total."""
    rollup_expr = inline_rows(
        [
            {"scope": "'file'", RUN_COL: RUN_COL, "file_name": "file_name"},
            {"scope": "'run'", RUN_COL: RUN_COL, "file_name": "NULL"},
            {"scope": "'all'", RUN_COL: "NULL", "file_name": "NULL"},
        ]
    )
    counts_df = _load_readable_files(spark, data_dir, IS_CSV).selectExpr(
        rollup_expr, "n_rows"
    )
    # Add a placeholder row so the grand total is reported even when there are no files.
    counts_df = counts_df.unionByName(
        spark.range(1).selectExpr("'all' AS scope"), allowMissingColumns=True
    )
    return aggregate(
        counts_df,
        ["scope", *FILE_KEY],
        {"n_files": "count(n_rows)", "n_rows": "coalesce(sum(n_rows), 0)"},
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inlier, outlier and missing lines per log and probe group, checking each group independently."""
    probe_means_df = add_probe_means(
        _load_readable_files(spark, data_dir, IS_LOG), PROBE_GROUPS
    )
    unpivot_expr = inline_rows(
        {"probe_group": text(prefix), "readings": channel}
        for channel, prefix in PROBE_GROUPS.items()
    )
    flagged_df = with_columns_evaluated_once(
        probe_means_df.selectExpr(RUN_COL, "file_name AS source_file", unpivot_expr),
        {"verdicts": array_inlier_flags_expr("readings", SPIKE_RULE)},
    )
    return with_columns(flagged_df, array_outlier_count_exprs("verdicts")).drop(
        "readings", "verdicts"
    )


def clean_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy log line with two probes (raw and smoothed), the control's inlier flag and the clock time."""
    cleaned_df = review_legacy_logs(
        _load_readable_files(spark, data_dir, IS_LEGACY_LOG),
        create_workspace(spark, "outliers"),
    )
    return cleaned_df.selectExpr(
        *FILE_KEY,
        "line_no",
        *LEGACY_PROBES,
        "uncoated_kept AS kept",
        "coated_smooth",
        "uncoated_smooth",
        "micros / 1e6D AS clock_seconds",
        f"{format_hours_minutes('micros div 1000000')} AS clock_label",
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the folders, ledger and master table to find files that lost their rows or would be ingested twice."""
    file_records_df = (
        read_raw(spark, data_dir, "log_files")
        .selectExpr(*FILE_KEY, "'folder' AS seen_in", "0L AS n_rows")
        .union(
            ledger_names(read_raw(spark, data_dir, "processed_logs")).selectExpr(
                "*", "'ledger'", "0L"
            )
        )
        .union(
            stored_files(read_raw(spark, data_dir, "master_logs")).selectExpr(
                *FILE_KEY, "'master'", "n_rows"
            )
        )
    )
    files_df = aggregate(
        file_records_df,
        FILE_KEY,
        {
            "in_folder": "any(seen_in = 'folder')",
            "in_ledger": "any(seen_in = 'ledger')",
            "master_rows": "sum(n_rows)",
        },
    )
    status_expr = "if(in_ledger, if(master_rows > 0, 'ok', 'no_rows'), if(master_rows > 0, 'not_in_ledger', 'new'))"
    return with_columns(
        files_df.where(f"in_ledger OR master_rows > 0 OR {IS_LOG}"),
        {"status": status_expr},
    )


def log_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log timestamps for gaps, overlaps and late arrivals that the continuous sample index hides."""
    logs_df = parse_timestamped_logs(read_raw(spark, data_dir, "log_files")).selectExpr(
        *FILE_KEY,
        "arrived_at",
        "started_at",
        "n_rows",
        f"{add_seconds('started_at', 'n_rows')} AS ended_at",
    )
    ordered_logs = OrderedTable(logs_df, [RUN_COL], ["file_name"]).scan(
        previous=earlier("max", "struct(file_name, ended_at)"),
        overtaken_at=scan_following("min", "arrived_at"),
    )
    return ordered_logs.frame.selectExpr(
        *FILE_KEY,
        "started_at",
        "n_rows",
        f"{seconds_between('previous.ended_at', 'started_at')} AS gap_seconds",
        f"{seconds_between('ended_at', 'arrived_at')} AS delay_seconds",
        "coalesce(overtaken_at < arrived_at, false) AS out_of_order",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive logs: header columns that were added, removed or reordered."""
    headers_df = _load_readable_files(spark, data_dir, IS_LOG).select(
        *FILE_KEY, "header"
    )
    changed_headers = (
        OrderedTable(headers_df, [RUN_COL], ["file_name"])
        .scan(previous=earlier("max", "struct(file_name, header)"))
        .where("header != previous.header")
    )
    return changed_headers.frame.selectExpr(
        *FILE_KEY,
        "previous.file_name AS previous_file",
        "sort_array(array_except(header, previous.header)) AS added",
        "sort_array(array_except(previous.header, header)) AS removed",
        "array_intersect(header, previous.header) != array_intersect(previous.header, header) AS reordered",
    )


def _load_readable_files(spark: SparkSession, data_dir: str, named: str) -> DataFrame:
    """Parse the latest delivery of each file matching the ``named`` SQL predicate and drop unreadable files."""
    return parse_bodies(
        get_latest_deliveries(read_raw(spark, data_dir, "log_files").where(named))
    ).where(IS_READABLE)
