"""Exact n-gram Jaccard similarity self-join using parity sketches, returned as clusters of near-duplicate documents.

1. Deduplicate identical texts, then filter out texts that share too few sketch blocks with any other text.
2. Self-join the candidates on their rarest blocks within each size band. Texts with the same block form a bucket.
   Buckets around the same text are merged into a cell, so a text's shingles are not shuffled once per block.
3. Split each cell into tiles of bounded size. Each tile verifies its pairs and emits only a spanning forest.
4. Replicate a large cell's most representative text (the hub) to all of its tiles. Texts that link to the hub are
   already connected, so only the remaining texts need cross-tile comparison.
5. Prune cross-tile comparisons using private shingles (those that occur in only one text), which put an upper
   bound on the similarity of every pair involving that text.

Runtime is therefore linear in the number of near duplicates and of templated texts filled in with unique words. It
is quadratic only for texts that fall just below the threshold because of shingles that also occur in other texts,
and even that work is distributed across tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.batches import to_binary_array, flatten_bytes, slice_batches
from heatrun.llm.columns import unpack_original_row
from heatrun.llm.components import find_connected_components
from heatrun.llm.hot_keys import salted_join
from heatrun.llm.recurring import KEY_FIELDS, build_keyed_batch, filter_duplicate_keys
from heatrun.llm.shingles import HashLists, build_shingle_sets, hash_words
from heatrun.llm.sketches import Sketcher
from heatrun.llm.staging import materialize_with_metrics, materialize
from heatrun.llm.texts import DIGEST_EXPR, DistinctTexts
from heatrun.operators.sizing import skew_safe_join, hash_salt
from heatrun.sources.shared import WorkspaceTracker

# Fewer extra blocks keep the prefilter over all texts cheap; more make the candidate join selective.
_SCREEN_SLACK = 1.25
_JOIN_SLACK = 2.0
# Cross-tile comparison uses larger tiles, because each tile is replicated once per tile it is paired with.
_CROSS_TILE_FACTOR = 4
# Texts in a large cell are classified by two boolean flags: `with_hub` and `loner`.
_KINDS = 4


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate detection.

    Two texts match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    The tile sizes bound per-task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_texts: int = 256
    tile_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.width, self.tile_texts, self.tile_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1]: {self}"
            )

    @property
    def sketcher(self) -> Sketcher:
        """The sketcher for this threshold, which is converted to an exact fraction."""
        return Sketcher(Fraction(self.threshold).limit_denominator(10_000))

    def sets(self, texts: pa.Array) -> HashLists:
        """Return the shingle set of each text."""
        return build_shingle_sets(
            hash_words(*flatten_bytes(pc.ascii_lower(texts))), self.width
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields a single
    shingle. Shingles are compared by 64-bit hashes of their words; nothing else is approximate.

    A null or blank text has no shingles and matches nothing. Each row is treated as a separate document, so
    duplicate rows match each other and each gets an output row. A null id is never chosen as the smallest.
    Other columns are ignored. Empty input gives empty output. Text length is limited only by task memory.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(similarity.sets(batch["text"]).sizes)
            )

    rows = docs.selectExpr(
        "doc_id AS doc_id", f"{DIGEST_EXPR} AS digest", "text AS text"
    )
    rows, metrics = materialize_with_metrics(
        rows.mapInArrow(
            count_shingles, rows.drop("text").schema.add("n_shingles", "long")
        )
    )

    texts = DistinctTexts.of(docs)
    roots = texts.catalog.join(_roots(texts, similarity), "text_no", "left")
    roots = roots.selectExpr("digest", "coalesce(root, text_no) AS root")
    component_ids = texts.catalog.selectExpr(
        "text_no AS root", "first_id AS component_id"
    )
    clusters = salted_join(
        roots, component_ids, "root", salt="digest", at_most=metrics["n"]
    )
    return salted_join(
        rows, clusters, "digest", salt="doc_id", at_most=metrics["n"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each :func:`cluster_near_duplicates` cluster.

    Rows with null or blank text are singleton clusters, so they are all kept.
    """
    has_words = r"coalesce(text, '') RLIKE '[^\\x20\\x09-\\x0D]'"
    texts = DistinctTexts.of(docs.where(has_words))
    duplicates = _roots(texts, similarity)
    deduplicated = texts.fetch(
        texts.catalog.select("text_no").join(duplicates, "text_no", "anti"),
        "struct(*) AS original",
    )
    return unpack_original_row(deduplicated).union(docs.where(f"NOT {has_words}"))


def _roots(texts: DistinctTexts, similarity: Similarity) -> DataFrame:
    """Map each non-root ``text_no`` to its ``root``, the smallest ``text_no`` in its connected component."""
    with WorkspaceTracker() as tracker:
        edges = _find_similarity_edges(texts, similarity)
    roots = find_connected_components(edges)
    tracker.release()
    return roots.withColumnRenamed("node", "text_no")


def _find_similarity_edges(texts: DistinctTexts, similarity: Similarity) -> DataFrame:
    """Return enough edges from a text ``node`` to a lower-numbered ``root`` to connect all similar texts."""
    sets = _find_candidate_sets(texts, similarity)
    tiles = _assign_tiles(_cells(sets, similarity), similarity)
    labeled, metrics = materialize_with_metrics(
        _connected(tiles, sets, ["cell", "tile"], similarity),
        unsettled="count_if(n_tiles > 1 AND NOT with_hub)",
    )
    if metrics["unsettled"]:
        tile_pairs = _build_tile_pairs(
            _find_link_candidates(labeled.where("n_tiles > 1"), sets, similarity),
            similarity,
        )
        labeled = labeled.union(
            _connected(tile_pairs, sets, ["cell", "tile", "other_tile"], similarity)
        )
    return labeled.where("text_no > label").selectExpr(
        "text_no AS node", "label AS root"
    )


def _find_candidate_sets(texts: DistinctTexts, similarity: Similarity) -> DataFrame:
    """Return the ``shingles`` of texts that share enough sketch blocks with other texts to possibly match one."""

    def compute_block_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            blocks = similarity.sketcher.blocks(
                similarity.sets(batch["text"]), _SCREEN_SLACK
            )
            yield build_keyed_batch(
                blocks.key,
                text_no=batch["text_no"].to_numpy()[blocks.row],
                needed=blocks.needed,
            )

    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "text_no": batch["text_no"],
                    "shingles": to_binary_array(*similarity.sets(batch["text"])),
                }
            )

    shared_blocks = filter_duplicate_keys(
        texts.fetch().mapInArrow(
            compute_block_keys, f"{KEY_FIELDS}, text_no bigint, needed int"
        )
    )
    candidates = (
        shared_blocks.groupBy("text_no", "needed")
        .count()
        .where("count >= needed")
        .select("text_no")
        .distinct()
    )
    return materialize(
        texts.fetch(materialize(candidates)).mapInArrow(
            compute_shingle_sets, "text_no bigint, shingles binary"
        )
    )


def _cells(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Group texts into cells so that every similar pair shares at least one cell.

    ``typicality`` measures how frequent a text's blocks are.
    """

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            shingles = HashLists.from_binary(batch["shingles"])
            key, row, band, min_shared = similarity.sketcher.blocks(
                shingles, _JOIN_SLACK
            )
            columns = [
                key.view("int64"),
                batch["text_no"].to_numpy()[row],
                shingles.sizes[row],
                band,
                min_shared,
            ]
            yield pa.record_batch(
                columns, names=["key", "text_no", "size", "band", "needed"]
            )

    postings = sets.mapInArrow(
        build_postings, "key bigint, text_no bigint, size bigint, band int, needed int"
    )
    buckets = aggregate(
        postings, ["key"], {"n": "count(1)", "leader": "min(text_no)"}
    ).where("n > 1")
    buckets, metrics = materialize_with_metrics(buckets, most="coalesce(max(n), 0)")
    shared_blocks = salted_join(
        postings,
        buckets,
        "key",
        salt="text_no",
        at_most=metrics["most"],
        counts=buckets,
    ).where("n > 1")
    # Prefix filter: a match shares at least `needed` blocks, so one remains after skipping the `needed - 1` most frequent.
    frequency_rank = (
        "row_number() OVER (PARTITION BY text_no, band ORDER BY n DESC, key)"
    )
    rarest_blocks = with_columns(shared_blocks, {"commonness": frequency_rank}).where(
        "commonness >= needed"
    )
    text_leaders, metrics = materialize_with_metrics(
        aggregate(
            rarest_blocks,
            ["text_no", "band", "size", "leader"],
            {"typicality": "sum(n)"},
        )
    )

    centres = materialize(
        aggregate(
            text_leaders, ["text_no"], {"centre": "min(leader)"}
        ).withColumnRenamed("text_no", "leader")
    )
    members = salted_join(
        text_leaders, centres, "leader", salt="text_no", at_most=metrics["n"]
    )
    members = with_columns(members, {"cell": "coalesce(centre, leader)"})
    return materialize(
        aggregate(
            members, ["cell", "text_no", "size"], {"typicality": "sum(typicality)"}
        )
    )


def _tile_count_expr(
    similarity: Similarity, factor: int = 1, condition: str = "true"
) -> str:
    """Build the SQL expression for a group's tile count. Each text has a minimum weight, to bound texts per tile."""
    weight = (
        f"greatest(size, {max(similarity.tile_shingles // similarity.tile_texts, 1)})"
    )
    return (
        f"ceil(sum(if({condition}, {weight}, 0)) / {factor * similarity.tile_shingles})"
    )


def _assign_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Hash-partition each cell's texts into tiles and replicate the cell's hub to every tile."""
    cell_aggs = {
        "n": "count(1)",
        "n_tiles": _tile_count_expr(similarity),
        "hub": "max(struct(typicality, text_no)).text_no",
    }
    cells = aggregate(members, ["cell"], cell_aggs).where("n > 1")
    tiles = "if(text_no = hub, sequence(0L, n_tiles - 1), array(pmod(xxhash64(text_no), n_tiles)))"
    return _join_cell_details(members, cells).selectExpr(
        "cell",
        "n_tiles",
        "text_no",
        "text_no AS label",
        "text_no = hub AS leads",
        f"explode({tiles}) AS tile",
    )


def _count_private_shingles(sets: DataFrame) -> DataFrame:
    """Count the ``private`` shingles (those in no other set) per ``text_no``, omitting texts that have none."""

    def find_shingle_owners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            shingles = HashLists.from_binary(batch["shingles"])
            values, first_indices, counts = np.unique(
                shingles.values, return_index=True, return_counts=True
            )
            owners = np.repeat(batch["text_no"].to_numpy(), shingles.sizes)[
                first_indices
            ]
            yield pa.record_batch(
                {
                    "shingle": values.view(np.int64),
                    "text_no": pa.array(owners, mask=counts > 1),
                }
            )

    owners = sets.mapInArrow(find_shingle_owners, "shingle bigint, text_no bigint")
    owners = aggregate(
        owners, ["shingle"], {"text_no": "if(count(1) = 1, max(text_no), NULL)"}
    )
    return aggregate(
        owners.where("text_no IS NOT NULL"), ["text_no"], {"private": "count(1)"}
    )


def _find_link_candidates(
    labeled: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the texts in large cells that may still have a match in another tile.

    ``spare`` is the maximum number of private shingles a matching text may have. A pair's intersection is at most
    ``size - private``, and its union is at least ``size`` plus the other text's private shingles.
    """
    # Deduplicate the hub, which is returned once per tile.
    members = aggregate(
        labeled,
        ["cell", "n_tiles", "text_no", "size", "with_hub"],
        {"label": "min(label)"},
    )
    cell_aggs = {
        "settled": "bool_and(with_hub)",
        "hub_label": "min(if(with_hub, label, NULL))",
    }
    members = materialize(
        _join_cell_details(
            members,
            aggregate(labeled, ["cell"], cell_aggs)
            .where("NOT settled")
            .drop("settled"),
        )
    )

    private_counts = _count_private_shingles(
        sets.join(members.select("text_no"), "text_no", "semi")
    )
    threshold = similarity.sketcher.threshold
    columns = {
        "spare": f"(size - private) * {threshold.denominator} div {threshold.numerator} - size",
        "label": "if(with_hub, hub_label, label)",
    }
    members = materialize(
        with_columns(
            members.join(private_counts, "text_no", "left").fillna({"private": 0}),
            columns,
        )
    )
    return _join_cell_details(
        members, aggregate(members, ["cell"], {"fewest": "min(private)"})
    ).where("spare >= fewest")


def _build_tile_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Re-tile large cells by ``kind`` and pair each text with the tiles of every kind that may contain a match.

    A ``loner`` is a text with ``private > spare``. Two loners never match, because the one with more private
    shingles always exceeds the other's ``spare`` limit.
    """
    members = with_columns(candidates, {"loner": "private > spare"})
    members = with_columns(members, {"kind": "2L * int(with_hub) + int(loner)"})
    kind_aggs = {
        "n": _tile_count_expr(similarity, _CROSS_TILE_FACTOR),
        "private": "min(private)",
        "spare": "max(spare)",
    }
    kinds = aggregate(members, ["cell", "kind", "with_hub", "loner"], kind_aggs)
    cells = aggregate(
        kinds,
        ["cell"],
        {"kinds": "collect_list(struct(kind, with_hub, loner, n, private, spare))"},
    )

    own_tile = f"kind + {_KINDS} * pmod(xxhash64(text_no), filter(kinds, k -> k.kind = kind)[0].n)"
    may_link = "NOT (with_hub AND k.with_hub) AND NOT (loner AND k.loner) AND k.private <= spare AND private <= k.spare"
    tiles = f"transform(filter(kinds, k -> {may_link}), k -> sequence(k.kind, {_KINDS} * k.n - 1, {_KINDS}))"
    return (
        _join_cell_details(members, cells)
        .selectExpr("*", f"{own_tile} AS own", f"explode(flatten({tiles})) AS partner")
        .selectExpr(
            "cell",
            "n_tiles",
            "text_no",
            "label",
            "own <= partner AS leads",
            "least(own, partner) AS tile",
            "greatest(own, partner) AS other_tile",
        )
    )


def _join_cell_details(members: DataFrame, cells: DataFrame) -> DataFrame:
    return skew_safe_join(members, cells, ["cell"], hash_salt("text_no"))


def _connected(
    tiles: DataFrame, sets: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Verify the pairs within a tile, or between two tiles, and assign connected texts their smallest ``label``."""

    def label_components(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.sort_by([("leads", "descending"), ("text_no", "ascending")])
        shingles = HashLists.from_binary(rows["shingles"].combine_chunks())
        n_left = pc.sum(rows["leads"]).as_py() if key[1] != key[-1] else None
        labels = similarity.sketcher.connect(shingles, rows["label"].to_numpy(), n_left)
        passthrough_columns = {
            name: rows[name] for name in ("cell", "n_tiles", "text_no")
        }
        return pa.table(
            {
                **passthrough_columns,
                "size": shingles.sizes,
                "label": labels,
                "with_hub": labels == labels[0],
            }
        )

    schema = "cell bigint, n_tiles bigint, text_no bigint, size bigint, label bigint, with_hub boolean"
    return (
        tiles.join(sets.hint("merge"), "text_no")
        .groupBy(*keys)
        .applyInArrow(label_components, schema)
    )
