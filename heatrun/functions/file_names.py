"""Expressions that classify and parse file names. All matching is case-sensitive."""

from heatrun.functions.sql import text

# File names found in run folders: logs, legacy logs, derived copies, and the file-based master and ledger.
LOG_NAME_PATTERN = r"\ALogFile_[0-9]{4}(-[0-9]{2}){5}\.csv\z"
LEGACY_LOG_SUFFIX = ".csv.csv"
SMOOTHED_SUFFIX = "_smoothed.csv"
MASTER_FILE_NAME = "master_logs.csv"
LEDGER_FILE_NAME = "processed_logs.txt"

IS_CSV = "endswith(file_name, '.csv')"
IS_LOG = f"(file_name RLIKE {text(LOG_NAME_PATTERN)})"
IS_LEGACY_LOG = f"endswith(file_name, {text(LEGACY_LOG_SUFFIX)})"
IS_MASTER = f"(file_name = {text(MASTER_FILE_NAME)})"
IS_INGEST_CANDIDATE = f"({IS_CSV} AND NOT endswith(file_name, {text(SMOOTHED_SUFFIX)}) AND NOT {IS_MASTER})"


def parse_log_start_time() -> str:
    """Parse the start time from a log's file name; null for other file names and for invalid dates."""
    year = "try_cast(substr(file_name, 9, 4) AS int)"
    other_fields = ", ".join(
        f"try_cast(substr(file_name, {start}, 2) AS int)" for start in range(14, 27, 3)
    )
    no_leap_second = "substr(file_name, 26, 2) < '60'"
    return f"if({IS_LOG} AND {no_leap_second} AND {year} > 0, try_make_timestamp_ntz({year}, {other_fields}), NULL)"
