"""Reference implementations of the queries over raw log files."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from tests.brute_force.basics import (
    CHANNELS,
    FAULT_VALUE,
    format_clock,
    group_rows,
    mean,
    minus,
    flag_near_median,
    plateaus,
    present,
    rolling,
    read_runs,
    table,
)

PREFIXES = ("AA03", "UN-1", "UN-2", "SE02")


def number(cell):
    cell = (cell or "").strip(" \t")
    if not set(cell) <= set("0123456789+-.eE"):
        return None
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except ValueError:
        return None


@dataclass
class Delivery:
    file_id: int
    series_id: int
    file_name: str
    arrived_at: datetime
    body: str

    def __post_init__(self):
        text = self.body.removeprefix("\ufeff").replace("\r\n", "\n")
        lines = [line.split(",") for line in text.split("\n") if line.strip(" \t")]
        self.key = (self.series_id, self.file_name)
        self.header, self.lines = (lines[0], lines[1:]) if lines else (None, [])
        self.bad_line = next(
            (
                n
                for n, cells in enumerate(self.lines, 1)
                if len(cells) > len(self.header)
            ),
            None,
        )
        self.readable = self.header is not None and self.bad_line is None
        self.is_log = bool(
            re.fullmatch(r"LogFile_\d\d\d\d(-\d\d){5}\.csv", self.file_name, re.ASCII)
        )
        self.is_candidate = self.file_name.endswith(".csv") and not (
            self.file_name.endswith("_smoothed.csv")
            or self.file_name == "master_logs.csv"
        )

    @property
    def start(self):
        try:
            return (
                datetime(*map(int, re.findall(r"\d+", self.file_name)))
                if self.is_log
                else None
            )
        except ValueError:
            return None

    @property
    def end(self):
        return self.start + timedelta(seconds=len(self.lines))

    def cells(self, name, header=None):
        header = header or self.header
        col_index = header.index(name) if name in header else math.inf
        return [
            cells[col_index] if col_index < len(cells) else None for cells in self.lines
        ]

    def means(self, prefix, skip=None):
        probe_readings = (
            [
                number(c)
                for name, c in zip(self.header, cells)
                if name.startswith(prefix)
            ]
            for cells in self.lines
        )
        return [
            mean(value for value in values if value != skip)
            for values in probe_readings
        ]

    def kept_lines(self):
        channels = [self.means(prefix) for prefix in PREFIXES]
        return [
            line
            for line, is_inlier in zip(zip(*channels), flag_near_median(channels[0]))
            if is_inlier
        ]


def read_deliveries(data_dir):
    deliveries_by_id = {
        row["file_id"]: Delivery(**row) for row in table(data_dir, "log_files")
    }
    return sorted(
        deliveries_by_id.values(), key=lambda file: (file.arrived_at, file.file_id)
    )


def get_latest_per_file(files):
    return sorted(
        {file.key: file for file in files}.values(), key=lambda file: file.key
    )


def latest(data_dir):
    return get_latest_per_file(read_deliveries(data_dir))


def logs(data_dir):
    return [file for file in latest(data_dir) if file.is_log and file.readable]


def read_first_readable_logs(data_dir):
    return get_latest_per_file(
        file
        for file in reversed(read_deliveries(data_dir))
        if file.is_log and file.readable
    )


def by_run(files):
    return group_rows(files, lambda file: file.series_id).items()


def ledger(data_dir):
    entries = (
        (row["series_id"], row["ledger_line"].strip(" \t\n\r\v\f"))
        for row in table(data_dir, "processed_logs")
    )
    return {entry for entry in entries if entry[1]}


def read_master_indexes(data_dir):
    """Return ``{(series_id, source_file): indexes}`` for the input ``master_logs`` table."""
    groups = group_rows(
        table(data_dir, "master_logs"),
        lambda row: (row["series_id"], row["source_file"]),
    )
    return {key: [row["index_sample"] for row in rows] for key, rows in groups.items()}


def master_rows(files, existing_indexes=None):
    for run, run_files in by_run(files):
        index = max(
            (
                max(indexes)
                for (series_id, _), indexes in (existing_indexes or {}).items()
                if series_id == run
            ),
            default=-1,
        )
        for file in run_files:
            for line in file.kept_lines():
                index += 1
                yield run, index, *line, file.file_name, format_clock(index)


def group_indexes_by_file(rows):
    return {
        key: [row[1] for row in file_rows]
        for key, file_rows in group_rows(rows, lambda row: (row[0], row[6])).items()
    }


def report(rows):
    def round_to_two_decimals(value):
        if value is None or abs(value) > 1e15:
            return value
        return float(Decimal(f"{value:.9f}").quantize(Decimal("0.01"), ROUND_HALF_EVEN))

    for run, run_rows in group_rows(
        sorted(rows, key=lambda row: row[1]), lambda row: row[0]
    ).items():
        smoothed = {
            name: rolling(mean, [row[col_index] for row in run_rows], 119)
            for col_index, name in enumerate(CHANNELS, 2)
        }
        for coating, coated_col, control_col in (
            ("SE02", "se02_temp", "uncoated_temp"),
            ("AA03", "aa03_temp", "uncoated_2_temp"),
        ):
            for segment_no, (first, last) in enumerate(
                plateaus(smoothed[coated_col]), 1
            ):
                coated_temps, control_temps = (
                    smoothed[coated_col][first : last + 1],
                    smoothed[control_col][first : last + 1],
                )
                gaps = list(map(minus, control_temps, coated_temps))
                abs_gaps = [abs(gap) for gap in present(gaps)]
                cooling_pct = mean(
                    100 * gap / baseline
                    for gap, baseline in zip(gaps, control_temps)
                    if gap is not None and baseline != 0
                )
                yield (
                    *(
                        run,
                        coating,
                        segment_no,
                        run_rows[first][1],
                        run_rows[last][1],
                        mean(control_temps),
                        mean(coated_temps),
                    ),
                    cooling_pct if coating == "SE02" else None,
                    *(
                        round_to_two_decimals(mean(abs_gaps)),
                        round_to_two_decimals(max(abs_gaps, default=None)),
                    ),
                )


def parse_csv_master_rows(data_dir, require_index):
    for file in latest(data_dir):
        if file.file_name == "master_logs.csv" and file.readable:
            header = [name.encode().lower().decode() for name in file.header]
            if "index_sample" in header:
                cells = file.cells("index_sample", header)
                indexes = [
                    int(cell) if re.fullmatch("[0-9]{1,18}", cell or "") else None
                    for cell in cells
                ]
            else:
                indexes = [] if require_index else range(len(file.lines))
            seen = {None}
            for index, source_file, *cells in zip(
                indexes,
                *(file.cells(name, header) for name in ("source_file", *CHANNELS)),
            ):
                if index not in seen:
                    seen.add(index)
                    yield file.series_id, index, *map(
                        number, cells
                    ), source_file or None, format_clock(index)


def ingest_logs(data_dir):
    processed_keys = ledger(data_dir)
    return master_rows(
        [file for file in logs(data_dir) if file.key not in processed_keys],
        read_master_indexes(data_dir),
    )


def ingest_to_warehouse(data_dir):
    columns = ("series_id", "index_sample", *CHANNELS, "source_file", "clock")
    master = [
        *(tuple(map(row.get, columns)) for row in table(data_dir, "master_logs")),
        *ingest_logs(data_dir),
    ]
    loaded_keys = {
        (row["series_id"], row["index_sample"], row["source_file"])
        for row in table(data_dir, "warehouse_temps")
    }
    return [row for row in master if (row[0], row[1], row[6]) not in loaded_keys]


def ingest_restart(data_dir):
    processed_keys, existing_indexes = ledger(data_dir), read_master_indexes(data_dir)
    pending_files = [file for file in logs(data_dir) if file.key not in processed_keys]
    updated_indexes = existing_indexes | group_indexes_by_file(
        master_rows(
            [file for file in pending_files if file.key not in existing_indexes],
            existing_indexes,
        )
    )
    processed_keys |= {file.key for file in pending_files}
    for key in processed_keys | set(updated_indexes):
        indexes = updated_indexes.get(key, [])
        yield *key, key in processed_keys, len(indexes), min(
            indexes, default=None
        ), max(indexes, default=None)


def stream_ingest_logs(data_dir):
    return master_rows(
        sorted(
            read_first_readable_logs(data_dir),
            key=lambda file: (file.arrived_at, file.file_name),
        )
    )


def stream_logs_to_report(data_dir):
    return report(stream_ingest_logs(data_dir))


def backfill_grown_files(data_dir):
    first_versions = read_first_readable_logs(data_dir)
    last_versions = get_latest_per_file(
        file for file in read_deliveries(data_dir) if file.is_log and file.readable
    )
    index_maps = [
        group_indexes_by_file(master_rows(files))
        for files in (first_versions, last_versions)
    ]
    for first, last in zip(first_versions, last_versions):
        old_indexes, new_indexes = (
            index_map.get(first.key, []) for index_map in index_maps
        )
        yield *first.key, first.body != last.body, len(old_indexes), len(
            new_indexes
        ), min(old_indexes, default=None), min(new_indexes, default=None)


def raw_logs_to_report(data_dir):
    return [
        (row[0], *row[2:8])
        for row in report(master_rows(logs(data_dir)))
        if row[1] == "SE02"
    ]


def migrate_csv_masters(data_dir):
    return parse_csv_master_rows(data_dir, require_index=False)


def continue_run_folders(data_dir):
    existing_rows = [
        (*list(row.values())[:-1], format_clock(row["index_sample"]))
        for row in table(data_dir, "master_logs")
    ]
    existing_runs = {row[0] for row in existing_rows}
    processed_keys = ledger(data_dir)
    initial_rows = existing_rows + [
        row
        for row in parse_csv_master_rows(data_dir, require_index=False)
        if row[0] not in existing_runs
    ]
    blocked_runs = {
        f.series_id
        for f in latest(data_dir)
        if f.file_name == "master_logs.csv" and not f.readable
    } - existing_runs
    pending_files = [
        file
        for file in logs(data_dir)
        if file.key not in processed_keys and file.series_id not in blocked_runs
    ]
    return [
        *initial_rows,
        *master_rows(pending_files, group_indexes_by_file(initial_rows)),
    ]


def logger_agreement_from_csv(data_dir):
    legacy_files_by_run = dict(
        by_run(
            file
            for file in latest(data_dir)
            if file.file_name.endswith(".csv.csv") and file.readable
        )
    )
    for export in (
        Delivery(file_id=0, arrived_at=None, **row)
        for row in table(data_dir, "second_exports")
    ):
        files = legacy_files_by_run.get(export.series_id, []) if export.readable else []
        legacy_cols = list(
            dict.fromkeys(legacy_col for file in files for legacy_col in file.header)
        )
        for col_index, (legacy_col, export_col) in list(
            enumerate(zip(legacy_cols, export.header or ()))
        )[1:]:
            legacy_values = [
                number(cell) for file in files for cell in file.cells(legacy_col)
            ]
            export_values = [
                number(cells[col_index]) if col_index < len(cells) else None
                for cells in export.lines
            ]
            abs_gaps = [
                abs(gap) for gap in present(map(minus, legacy_values, export_values))
            ]
            yield *export.key, col_index, f"{legacy_col}_flex vs {export_col}", len(
                abs_gaps
            ), mean(abs_gaps)


def steady_state_report_from_csv(data_dir):
    return report(parse_csv_master_rows(data_dir, require_index=True))


def export_master_csv(data_dir):
    return [
        (*row.values(), n)
        for rows in read_runs(data_dir, "master_logs").values()
        for n, row in enumerate(rows, 1)
    ]


def compile_logs(data_dir):
    for run, files in by_run(
        file
        for file in latest(data_dir)
        if file.file_name.endswith(".csv.csv") and file.readable
    ):
        for name in {name for file in files for name in file.header}:
            cells = [
                (file.file_name, cell or None)
                for file in files
                for cell in file.cells(name)
            ]
            yield from (
                (run, index, f"{name}_flex", *cell) for index, cell in enumerate(cells)
            )


def clean_legacy_logs(data_dir):
    for file in latest(data_dir):
        if (
            file.file_name.endswith(".csv.csv")
            and file.readable
            and {"21.174-1", "Uncoated -2"} <= set(file.header)
        ):
            coated, uncoated = (
                [number(cell) for cell in file.cells(name)]
                for name in ("21.174-1", "Uncoated -2")
            )
            columns = (
                coated,
                uncoated,
                flag_near_median(uncoated),
                rolling(mean, coated, 19),
                rolling(mean, uncoated, 19),
            )
            for line_no, (time, *values) in enumerate(
                zip(file.cells("Time"), *columns), 1
            ):
                match = re.fullmatch(
                    r"([0-9]{1,2}):([0-9]{1,2}\.[0-9]{1,6})", time or ""
                )
                is_valid = match and int(match[1]) < 60 and float(match[2]) < 60
                clock = (
                    (int(match[1]) * 60 + float(match[2]), f"00:{int(match[1]):02}")
                    if is_valid
                    else (None, None)
                )
                yield *file.key, line_no, *values, *clock


def discover_log_files(data_dir):
    processed_keys = ledger(data_dir)
    pending_counts = Counter()
    version_counts = Counter(file.key for file in read_deliveries(data_dir))
    for file in latest(data_dir):
        status_rules = (
            ("ignored", not file.is_candidate),
            ("done", file.key in processed_keys),
            ("misnamed", not file.is_log),
        )
        status = next((name for name, applies in status_rules if applies), "pending")
        pending_counts[file.series_id] += status == "pending"
        queue_position = pending_counts[file.series_id] if status == "pending" else None
        yield *file.key, status, queue_position, version_counts[file.key], len(
            file.body.encode()
        )


def rejected_files(data_dir):
    for file in latest(data_dir):
        if file.is_candidate and not file.is_log:
            yield *file.key, "bad_name", None
        elif file.is_candidate and not file.readable:
            yield *file.key, "too_many_cells" if file.header else "empty", file.bad_line


def scan_log_readings(data_dir):
    return [
        (
            *file.key,
            line_no,
            col_index + 1,
            name,
            number(cells[col_index]) if col_index < len(cells) else None,
        )
        for file in logs(data_dir)
        for line_no, cells in enumerate(file.lines, 1)
        for col_index, name in enumerate(file.header)
        if name != "Time"
    ]


def file_row_counts(data_dir):
    files = [
        file
        for file in latest(data_dir)
        if file.file_name.endswith(".csv") and file.readable
    ]
    yield "all", None, None, len(files), sum(len(file.lines) for file in files)
    yield from (
        ("run", run, None, len(run_files), sum(len(f.lines) for f in run_files))
        for run, run_files in by_run(files)
    )
    yield from (("file", *file.key, 1, len(file.lines)) for file in files)


def outlier_counts(data_dir):
    for file in logs(data_dir):
        for prefix in PREFIXES:
            values = file.means(prefix)
            n_inliers = sum(flag_near_median(values))
            n_missing = values.count(None)
            yield *file.key, prefix, len(values), n_inliers, len(
                values
            ) - n_inliers - n_missing, n_missing


def ledger_audit(data_dir):
    files = {file.key: file for file in latest(data_dir)}
    processed_keys = ledger(data_dir)
    master_indexes = read_master_indexes(data_dir)
    statuses = {
        (True, True): "ok",
        (True, False): "no_rows",
        (False, True): "not_in_ledger",
        (False, False): "new",
    }
    for key in (
        processed_keys
        | set(master_indexes)
        | {key for key, file in files.items() if file.is_log}
    ):
        yield *key, key in files, key in processed_keys, len(
            master_indexes.get(key, [])
        ), statuses[key in processed_keys, key in master_indexes]


def log_timeline_audit(data_dir):
    one_second = timedelta(seconds=1)
    for _, files in by_run(
        file for file in read_first_readable_logs(data_dir) if file.start
    ):
        for i, file in enumerate(files):
            gap_seconds = (file.start - files[i - 1].end) // one_second if i else None
            is_out_of_order = any(
                other.arrived_at < file.arrived_at for other in files[i + 1 :]
            )
            yield *file.key, file.start, len(file.lines), gap_seconds, (
                file.arrived_at - file.end
            ) // one_second, is_out_of_order


def header_drift(data_dir):
    for _, files in by_run(logs(data_dir)):
        for old, new in zip(files, files[1:]):
            if old.header != new.header:
                new_cols = set(new.header)
                old_cols = set(old.header)
                is_reordered = sorted(
                    new_cols & old_cols, key=old.header.index
                ) != sorted(new_cols & old_cols, key=new.header.index)
                yield *new.key, old.file_name, sorted(new_cols - old_cols), sorted(
                    old_cols - new_cols
                ), is_reordered


def stream_window_temperatures(data_dir):
    readings = []
    for file in (file for file in read_first_readable_logs(data_dir) if file.start):
        for prefix in PREFIXES:
            for offset, value in enumerate(file.means(prefix, skip=FAULT_VALUE)):
                event_time = file.start + timedelta(seconds=offset)
                if value is not None:
                    readings.append(
                        (
                            file.series_id,
                            event_time.replace(
                                minute=event_time.minute // 10 * 10, second=0
                            ),
                            prefix,
                            value,
                        )
                    )
    for key, window_rows in group_rows(readings, lambda row: row[:3]).items():
        yield *key, len(window_rows), mean(row[3] for row in window_rows), max(
            row[3] for row in window_rows
        )


def stream_logging_sessions(data_dir):
    for run, files in by_run(
        file for file in read_first_readable_logs(data_dir) if file.start
    ):
        sessions = []
        for file in files:
            if (
                not sessions
                or (
                    file.start - max(other.end for other in sessions[-1])
                ).total_seconds()
                > 60
            ):
                sessions.append([])
            sessions[-1].append(file)
        for session_files in sessions:
            yield run, session_files[0].start, max(f.end for f in session_files), len(
                session_files
            ), sum(len(f.lines) for f in session_files)
