"""Deduplicate a stream of log deliveries, handling repeated and unreadable deliveries of the same file."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatrun.functions.file_names import IS_LOG
from heatrun.functions.sql import with_columns
from heatrun.operators.logs import check_names
from heatrun.rig import FILE_KEY, RUN_COL
from heatrun.sources.log_text import IS_READABLE, parse_bodies
from heatrun.streaming.runner import ARRIVAL_MICROS_EXPR, group_by_state_shard

_DELIVERY_SORT_COLUMNS = ("unusable", "arrival", "file_id", "body")
_NULL_SORT_SENTINEL = f"{2**63 - 1}L"


def stream_first_readable_logs(deliveries: DataFrame) -> DataFrame:
    """Return a stream of each log's first readable delivery, parsed, with its ``arrival`` in microseconds.

    Until a file has a readable delivery, each batch emits its earliest delivery with a ``problem`` instead. The state
    tracks accepted files. ``dropDuplicates`` is not used because it keeps an arbitrary delivery within a batch.
    """
    masked_df = with_columns(deliveries, {"body": f"if({IS_LOG}, body, '')"})
    validated_df = parse_bodies(masked_df, keep_body=True).selectExpr(
        # Replace nulls, since pandas converts integer columns that contain them to floats.
        f"coalesce(string({RUN_COL}), '') AS {RUN_COL}",
        "file_name",
        f"NOT {IS_READABLE} AS unusable",
        f"coalesce({ARRIVAL_MICROS_EXPR}, {_NULL_SORT_SENTINEL}) AS arrival",
        f"coalesce(file_id, {_NULL_SORT_SENTINEL}) AS file_id",
        "coalesce(body, '') AS body",
    )
    deduplicated_df = group_by_state_shard(
        validated_df, FILE_KEY
    ).applyInPandasWithState(
        _select_earliest_deliveries,
        f"{RUN_COL} string, file_name string, arrival bigint, body string",
        "accepted string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    deduplicated_df = with_columns(
        deduplicated_df,
        {
            RUN_COL: f"try_cast({RUN_COL} AS bigint)",
            "arrival": f"nullif(arrival, {_NULL_SORT_SENTINEL})",
        },
    )
    return check_names(parse_bodies(deduplicated_df))


def _select_earliest_deliveries(
    shard: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # Space-delimited state is safe: only valid log file names are accepted, and they contain no whitespace.
    accepted_files = set(state.get[0].split() if state.exists else ())
    earliest_by_file = {}
    for pdf in arrivals:
        for run_id, file_name, *delivery in zip(
            *(pdf[column].tolist() for column in (*FILE_KEY, *_DELIVERY_SORT_COLUMNS))
        ):
            if f"{run_id}/{file_name}" not in accepted_files:
                earliest_by_file[run_id, file_name] = min(
                    delivery, earliest_by_file.get((run_id, file_name), delivery)
                )
    if readable_files := [
        f"{run_id}/{file_name}"
        for (run_id, file_name), (unusable, *_) in earliest_by_file.items()
        if not unusable
    ]:
        state.update((" ".join([*accepted_files, *readable_files]),))
    if earliest_by_file:
        rows = [
            (*file_key, arrival, body)
            for file_key, (_, arrival, _, body) in earliest_by_file.items()
        ]
        yield pd.DataFrame(rows, columns=[*FILE_KEY, "arrival", "body"])
