"""Data for the two live charts: smoothed curves with start and end markers for the report's plateaus."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, floor_div, inline_rows, text, with_columns
from heatrun.jobs.report import REPORT_SMOOTHING, smoothed
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import skew_safe_join
from heatrun.rig import (
    CHANNELS,
    COATINGS,
    END_MARKER,
    INDEX_COL,
    RUN_COL,
    SAMPLE_KEY,
    START_MARKER,
    get_chart_title,
)
from heatrun.settings import block_rows
from heatrun.sources.partitions import RevisionTable, get_latest_revisions
from heatrun.streaming.report import read_report

_CURVES_SCHEMA = ", ".join(
    [
        f"{RUN_COL} bigint",
        f"{INDEX_COL} bigint",
        "clock string",
        *(f"{name} double" for name in CHANNELS),
    ]
)


def update_curves(
    tails: DataFrame, changes: DataFrame, location: str, revision: int
) -> None:
    """Upsert the points whose smoothing window may overlap a run's ``changed_from`` to ``changed_to`` range."""
    spark = tails.sparkSession
    timeline = smoothed(
        skew_safe_join(
            tails, changes, [RUN_COL], salt=floor_div(INDEX_COL, block_rows(spark))
        )
    )
    points_df = timeline.step(
        {"oldest": f"lag({INDEX_COL}, {REPORT_SMOOTHING.before}) {timeline.in_order}"}
    ).to_frame()
    changed_df = points_df.where(
        f"{INDEX_COL} >= changed_from AND coalesce(oldest <= changed_to, true)"
    )
    _get_curves_table(spark, location).append(
        revision, changed_df.select(*SAMPLE_KEY, "clock", *CHANNELS)
    )


def read_charts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per sample and ``chart``: ``clock``, ``coated_temp``, ``control_temp``, ``segment_no`` and ``marker``.

    Markers are derived from the stored report, so they always match it and can move without rewriting any points.
    """
    curves_table = _get_curves_table(spark, location)
    block_size = block_rows(spark)
    history_df = with_columns(
        curves_table.history(), {"block": floor_div(INDEX_COL, block_size)}
    )
    blocks_df = history_df.select(RUN_COL, "block").distinct()
    # Repartition by block so that revision deduplication and the plateau join share one shuffle.
    points_df = get_latest_revisions(
        history_df.repartition(RUN_COL, "block"), [RUN_COL, "block", INDEX_COL]
    )
    contains_index = (
        f"p -> p.first_index <= {INDEX_COL} AND {INDEX_COL} <= p.last_index"
    )
    charts_expr = inline_rows(
        {
            "chart": text(get_chart_title(name)),
            "clock": "clock",
            "coated_temp": coating.coated,
            "control_temp": coating.control,
            "plateau": f"get(filter({name}, {contains_index}), 0)",
        }
        for name, coating in COATINGS.items()
    )
    points_df = points_df.join(
        _group_plateaus_by_block(read_report(spark, location), blocks_df, block_size),
        [RUN_COL, "block"],
        "left",
    )
    marker_expr = (
        f"CASE {INDEX_COL} WHEN plateau.first_index THEN {text(START_MARKER)} "
        f"WHEN plateau.last_index THEN {text(END_MARKER)} END AS marker"
    )
    return points_df.selectExpr(*SAMPLE_KEY, charts_expr).selectExpr(
        "* EXCEPT (plateau)", "plateau.segment_no", marker_expr
    )


def count_markers(spark: SparkSession, location: str) -> DataFrame:
    """Return ``n_starts`` and ``n_ends`` per run and ``chart``. Each plateau in the stored report adds one to both."""
    titles_expr = inline_rows(
        {"coating": text(name), "chart": text(get_chart_title(name))}
        for name in COATINGS
    )
    charts_df = (
        _get_curves_table(spark, location)
        .history()
        .select(RUN_COL)
        .distinct()
        .selectExpr(RUN_COL, titles_expr)
    )
    plateaus_df = charts_df.join(
        read_report(spark, location), [RUN_COL, "coating"], "left"
    )
    return aggregate(
        plateaus_df,
        [RUN_COL, "chart"],
        {"n_starts": "count(first_index)", "n_ends": "count(last_index)"},
    )


def _get_curves_table(spark: SparkSession, location: str) -> RevisionTable:
    return RevisionTable(spark, f"{location}/curves", _CURVES_SCHEMA, SAMPLE_KEY)


def _group_plateaus_by_block(
    report_df: DataFrame, blocks_df: DataFrame, size: int
) -> DataFrame:
    """Collect the plateaus that start in each index block, plus the last preceding one, into one column per coating."""
    starts_df = report_df.selectExpr(
        RUN_COL,
        f"{floor_div('first_index', size)} AS block",
        "coating",
        "struct(first_index, last_index, segment_no) AS p",
    )
    collect_exprs = {
        name: f"collect_list(p) FILTER (WHERE coating = {text(name)})"
        for name in COATINGS
    }
    grouped_df = aggregate(
        starts_df.unionByName(blocks_df, allowMissingColumns=True),
        [RUN_COL, "block"],
        collect_exprs,
    )
    previous_plateau_scans = {
        f"{name}_before": earlier("max", f"array_max({name})") for name in COATINGS
    }
    with_previous_df = (
        OrderedTable(grouped_df, [RUN_COL], ["block"])
        .scan(**previous_plateau_scans)
        .frame
    )
    return with_previous_df.selectExpr(
        RUN_COL,
        "block",
        *(f"concat({name}, array({name}_before)) AS {name}" for name in COATINGS),
    )
