"""Incremental refresh of the steady-state report, with support for out-of-order samples."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, text, with_columns
from heatrun.jobs.report import (
    REPORT_SCHEMA,
    measure_plateaus,
    format_plateau_report,
    smoothed,
)
from heatrun.operators.block_arrays import BlockArrays
from heatrun.operators.channels import nullify_non_finite
from heatrun.operators.ordered import OrderedTable, scan_following
from heatrun.operators.plateaus import REPORT_DETECTOR
from heatrun.operators.sizing import (
    skew_safe_join,
    broadcast_if_small,
    checkpoint,
    hash_salt,
    checkpoint_with_metrics,
)
from heatrun.operators.timeline import Timeline
from heatrun.rig import COATINGS, INDEX_COL, RUN_COL
from heatrun.sources.master import MasterStore
from heatrun.sources.partitions import RevisionTable

# Stored with each row. Samples after ``settled_index`` cannot change the report up to the row's ``last_index``,
# and samples before ``resume_index`` are not needed to detect later plateaus.
_RESUME_POINT_COLUMNS = ("settled_index", "resume_index")
# Sentinel segment number for a row that records the latest position known to be outside any plateau.
_NO_PLATEAU_SEGMENT_NO = 0
_RUN_COATING_KEY = [RUN_COL, "coating"]
_EXPLODE_COATINGS_EXPR = f"explode(array({', '.join(map(text, COATINGS))})) AS coating"
# No drift limit, because a drifting segment may still become a plateau as it grows.
_CANDIDATE_DETECTOR = replace(REPORT_DETECTOR, max_drift=None)


@dataclass(frozen=True)
class ReportRefresh:
    """Plan for recomputing the report rows that a batch of new samples may invalidate.

    ``anchors`` has one row per affected run and coating, with the number of plateaus that remain valid (``n_settled``)
    and the index up to which the report is valid (``settled_until``). ``unsettled`` holds the stored rows after that
    index, and ``tails`` holds the samples needed to recompute them.
    """

    table: RevisionTable
    revision: int
    anchors: DataFrame
    unsettled: DataFrame
    tails: DataFrame

    @classmethod
    def of(
        cls, master: MasterStore, changes: DataFrame, location: str, revision: int
    ) -> Self:
        """Build the plan for the runs in ``changes``, where ``changed_from`` is each run's lowest new index."""
        table = _get_report_table(master.spark, location)
        stored_df = table.current(runs=changes, before=revision)
        stored_df = skew_safe_join(
            stored_df,
            changes.select(RUN_COL, "changed_from"),
            [RUN_COL],
            hash_salt("segment_no"),
        )
        stored_df = checkpoint(
            with_columns(
                stored_df, {"settled": "coalesce(settled_index < changed_from, false)"}
            )
        )
        settled_df = stored_df.where("settled").unionByName(
            changes.selectExpr(RUN_COL, _EXPLODE_COATINGS_EXPR),
            allowMissingColumns=True,
        )
        anchor_exprs = {
            "n_settled": "coalesce(max(segment_no), 0)",
            "settled_until": "max(last_index)",
            "resume_from": "max_by(resume_index, last_index)",
        }
        anchors_df, metrics = checkpoint_with_metrics(
            aggregate(settled_df, _RUN_COATING_KEY, anchor_exprs)
        )
        from_index_expr = "if(count(resume_from) = count(1), min(resume_from), NULL)"
        tails_df = nullify_non_finite(
            master.read_from(
                aggregate(anchors_df, [RUN_COL], {"from_index": from_index_expr})
            )
        )
        return cls(
            table,
            revision,
            broadcast_if_small(anchors_df, metrics["n"]),
            stored_df.where("NOT settled"),
            tails_df,
        )

    def write_report(self) -> None:
        """Upsert the recomputed plateaus and delete those that no longer qualify."""
        timeline = smoothed(self.tails, as_arrays=True)
        detector_timeline = REPORT_DETECTOR.prepare(timeline, [])
        detected = measure_plateaus(
            _add_resume_points(timeline, detector_timeline),
            at_end=_RESUME_POINT_COLUMNS,
            detector=_CANDIDATE_DETECTOR,
        )
        candidates_df = detected.frame.join(self.anchors, _RUN_COATING_KEY)
        candidates_df = checkpoint(
            candidates_df.where("settled_until IS NULL OR first_index > settled_until")
        )

        plateaus = OrderedTable(
            candidates_df, detected.keys, detected.order, detected.at_most
        ).where(REPORT_DETECTOR.accepts)
        plateaus = (
            plateaus.numbered("segment_no")
            .with_columns(segment_no="segment_no + n_settled")
            .frame
        )
        report_df = format_plateau_report(plateaus, _RESUME_POINT_COLUMNS)
        report_df = report_df.unionByName(
            self._places_between(candidates_df, detector_timeline),
            allowMissingColumns=True,
        )
        self.table.append(self.revision, report_df, self.unsettled)

    def _places_between(
        self, candidates_df: DataFrame, detector_timeline: Timeline
    ) -> DataFrame:
        """Return a resume point near each run's end, so that runs without plateaus are not reread in full on every batch.

        The point is far enough from the end that any open segment containing it is long enough to be a candidate.
        """
        end_offset = REPORT_DETECTOR.min_rows + detector_timeline.after + 1
        end_indexes_df = _get_indexes_from_end(
            self.tails,
            {
                INDEX_COL: 0,
                "place": end_offset,
                "resume_index": end_offset + detector_timeline.before,
            },
        )
        resume_points_df = end_indexes_df.where("resume_index IS NOT NULL").selectExpr(
            "*", _EXPLODE_COATINGS_EXPR
        )
        # At most one candidate fits between the resume point and the end, so only the last two can contain it.
        rank_expr = "row_number() OVER (PARTITION BY series_id, coating ORDER BY first_index DESC)"
        spans_df = with_columns(candidates_df, {"latest": rank_expr}).where(
            "latest <= 2"
        )
        spans_df = aggregate(
            spans_df,
            _RUN_COATING_KEY,
            {"spans": "collect_list(struct(first_index, last_index))"},
        )
        is_covered = "exists(spans, span -> span.first_index <= place AND place <= span.last_index)"
        resume_points_df = resume_points_df.join(
            spans_df, _RUN_COATING_KEY, "left"
        ).where(f"NOT coalesce({is_covered}, false)")
        return resume_points_df.selectExpr(
            *_RUN_COATING_KEY,
            f"{_NO_PLATEAU_SEGMENT_NO}L AS segment_no",
            "place AS last_index",
            f"{INDEX_COL} AS settled_index",
            "resume_index",
        )


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the report as of the last completed batch."""
    return (
        _get_report_table(spark, location)
        .current()
        .where(f"segment_no != {_NO_PLATEAU_SEGMENT_NO}")
        .drop(*_RESUME_POINT_COLUMNS)
    )


def _get_report_table(spark: SparkSession, location: str) -> RevisionTable:
    schema = ", ".join(
        [REPORT_SCHEMA, *(f"{name} bigint" for name in _RESUME_POINT_COLUMNS)]
    )
    return RevisionTable(
        spark, f"{location}/report", schema, [*_RUN_COATING_KEY, "segment_no"]
    )


def _get_indexes_from_end(samples: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Return, per run, the sample index at each row offset from the last row, or null if the run is too short.

    Indexes are packed into bitmaps of 64 consecutive values before the shuffle.
    """
    bitmaps_df = with_columns(samples, {"word_no": f"shiftright({INDEX_COL}, 6)"})
    bitmaps_df = aggregate(
        bitmaps_df,
        [RUN_COL, "word_no"],
        {"bits": f"bit_or(shiftleft(1L, int({INDEX_COL} & 63)))"},
    )
    bitmaps_df = (
        OrderedTable(bitmaps_df, [RUN_COL], ["word_no"])
        .scan(n_later=scan_following("sum", "bit_count(bits)"))
        .frame
    )
    set_bits_desc = "filter(sequence(63, 0), n -> getbit(bits, n) = 1)"
    index_exprs = {
        name: f"max(if({offset} - n_later BETWEEN 0 AND 63, word_no * 64 + get({set_bits_desc}, int({offset} - n_later)), NULL))"
        for name, offset in offsets.items()
    }
    return aggregate(bitmaps_df, [RUN_COL], index_exprs)


def _add_resume_points(timeline: Timeline, detector_timeline: Timeline) -> Timeline:
    first_index_expr = f"min({INDEX_COL}) {timeline.over_rows(None, 0)}"
    # Look ahead one extra row, since the next row closes a plateau. Otherwise the detector's margins cover both lookups.
    lookahead = detector_timeline.after + 1
    lookback = detector_timeline.before
    resume_point_exprs = {
        "settled_index": f"lead({INDEX_COL}, {lookahead}) {timeline.in_order}",
        "resume_index": f"coalesce(lag({INDEX_COL}, {lookback}) {timeline.in_order}, {first_index_expr})",
    }

    def compute_resume_points(block: BlockArrays) -> dict[str, pa.Array]:
        resume_rows = block.row - np.minimum(block.n_before, lookback)
        return {
            "settled_index": block.shifted(INDEX_COL, lookahead),
            "resume_index": block.columns[INDEX_COL].take(resume_rows),
        }

    return timeline.step(resume_point_exprs, after=1, on_arrays=compute_resume_points)
