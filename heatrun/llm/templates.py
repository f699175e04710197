"""Infer page templates from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token is an element or a text block, identified by its path in the page. Tokens generated by the same part of a
template have equal counts on every page, so they share an occurrence vector. Large, frequent classes of such
tokens are candidates. A class is valid if its tokens appear in a consistent order and its instances nest within
those of other classes. The valid classes form the template, and the gaps between their tokens are its slots.

Different layouts on one host may reuse a path for different content, which mixes up slots and breaks class nesting.
Templates are therefore inferred at two scopes: per host, and per layout (pages with the same fixed-text classes).

Occurrence vectors are compared by an additive fingerprint, so a scope's pages never have to fit in one task. Pages with
the same classes share a shape and are joined to only those classes, so a template is never larger than its page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.batches import slice_batches
from heatrun.llm.markup import Node, parse_page
from heatrun.llm.staging import materialize_with_metrics, materialize
from heatrun.operators.sizing import broadcast_if_small, hash_salt
from heatrun.settings import broadcast_rows

_TOKEN_COUNTS_TYPE = pa.struct(
    {name: pa.int64() for name in ("token", "count", "prose", "links")}
    | {"is_text": pa.bool_()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "scope": pa.int64(),
        "page": pa.int64(),
        "tokens": pa.list_(_TOKEN_COUNTS_TYPE),
        "events": pa.list_(pa.int64()),
    }
)
_VALIDATION_SCHEMA = pa.schema(
    {
        "scope": pa.int64(),
        "class_id": pa.int64(),
        "pattern": pa.int64(),
        "valid": pa.bool_(),
    }
)
_PAGES_PER_BATCH = 512


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum size (``min_tokens``) and support (``min_pages``) of a class, regardless of the host's page count."""

    min_tokens: int = 2
    min_pages: int = 3


class _ShapeTemplates(NamedTuple):
    """One ``template`` row per ``shape``, and the total token count across all templates."""

    rows: DataFrame
    n_tokens: int


class _InferenceResult(NamedTuple):
    """Class membership per page, validation results per class, the shape of each page and the template of each shape."""

    members: DataFrame
    classes: DataFrame
    shapes: DataFrame
    templates: _ShapeTemplates


def with_templates(
    pages: DataFrame, thresholds: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Add ``host_template`` and ``layout_template`` to pages ``(host, page_id, html)``; see :func:`decode_templates`.

    Each entry holds a ``token``, its ``class_id``, the number of pages containing it (``n_pages``), and the mean
    character count of its subtree outside links (``prose``) and inside links (``links``). Both templates are null for
    pages with a null host, and ``layout_template`` is null on hosts with a single layout.
    """
    pages = with_columns(pages, {"page": "xxhash64(host, page_id, html)"})
    pages_with_host = pages.where("host IS NOT NULL").selectExpr(
        "xxhash64(host) AS scope", "page", "html"
    )
    outlines = materialize(
        pages_with_host.mapInArrow(
            _parse_outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
        )
    )
    host_result = _infer_templates(outlines, thresholds)
    pages = _join_templates(
        pages, host_result.shapes, host_result.templates, "host_template"
    )

    layout_scopes, metrics = materialize_with_metrics(
        _build_layout_scopes(host_result, thresholds)
    )
    if not metrics["n"]:
        return with_columns(
            pages, {"layout_template": "if(false, host_template, NULL)"}
        ).drop("page")
    outlines = outlines.join(broadcast_if_small(layout_scopes, metrics["n"]), "page")
    layout_result = _infer_templates(
        outlines.selectExpr("layout AS scope", "member AS page", "tokens", "events"),
        thresholds,
    )
    return _join_templates(
        pages, layout_result.shapes, layout_result.templates, "layout_template"
    ).drop("page")


def decode_templates(column: pa.StructArray) -> Iterator[dict[int, dict]]:
    """Yield each row's template as a dict keyed by token, cached per shape. A null template yields an empty dict."""
    cache = {None: {}}
    shapes, entry_lists = column.flatten()
    for shape, entries in zip(shapes.to_pylist(), entry_lists):
        if shape not in cache:
            cache[shape] = {entry["token"]: entry for entry in entries.as_py()}
        yield cache[shape]


def _infer_templates(
    outlines: DataFrame, thresholds: SupportThresholds
) -> _InferenceResult:
    candidates, candidate_metrics = materialize_with_metrics(
        _find_candidate_classes(outlines, thresholds), n_classes="count_if(leads)"
    )
    representatives = candidates.where("leads").select(
        "scope", "token", "class_id", "n_pages", "has_text"
    )
    members, member_metrics = materialize_with_metrics(
        _assign_page_classes(
            outlines,
            broadcast_if_small(representatives, candidate_metrics["n_classes"] or 0),
        )
    )
    shapes = broadcast_if_small(members.select("page", "shape"), member_metrics["n"])
    shape_classes = members.selectExpr(
        "scope", "shape", "explode(classes) AS class_id"
    ).distinct()
    tokens = shape_classes.join(
        broadcast_if_small(candidates, candidate_metrics["n"]), ["scope", "class_id"]
    )

    candidate_templates = _collect_shape_templates(
        tokens, "token", "class_id", "n_pages"
    )
    pages_with_templates = _join_templates(
        outlines.select("scope", "page", "events"),
        shapes,
        candidate_templates,
        "template",
    )
    validation_results = pages_with_templates.mapInArrow(
        _validate_class_batches, from_arrow_schema(_VALIDATION_SCHEMA)
    )
    class_validity = aggregate(
        validation_results,
        ["scope", "class_id"],
        {"valid": "bool_and(valid) AND min(pattern) = max(pattern)"},
    )
    classes = materialize(class_validity.join(representatives, ["scope", "class_id"]))
    tokens = tokens.join(classes.where("valid"), ["scope", "class_id"], "semi")
    return _InferenceResult(
        members,
        classes,
        shapes,
        _collect_shape_templates(
            tokens, "token", "class_id", "n_pages", "prose", "links"
        ),
    )


def _find_candidate_classes(
    outlines: DataFrame, thresholds: SupportThresholds
) -> DataFrame:
    """Return the tokens of the candidate classes, with ``leads`` marking one representative token per class.

    Text-only classes are excluded, because text that repeats without an element is not part of a template.
    """
    token_aggs = {
        "n_pages": "count(1)",
        "class_id": "xxhash64(sum(cast(xxhash64(page, count) AS decimal(20, 0))))",
        "prose": "avg(prose)",
        "links": "avg(links)",
        "is_text": "bool_and(is_text)",
    }
    tokens = aggregate(
        outlines.selectExpr("scope", "page", "inline(tokens)"),
        ["scope", "token"],
        token_aggs,
    )
    tokens = materialize(tokens.where(f"n_pages >= {thresholds.min_pages}"))
    class_aggs = {
        "n_tokens": "count(1)",
        "n_texts": "count_if(is_text)",
        "leader": "min(token)",
    }
    candidates = with_columns(
        tokens,
        {
            name: f"{sql} OVER (PARTITION BY scope, class_id)"
            for name, sql in class_aggs.items()
        },
    )
    candidates = candidates.where(
        f"n_tokens >= {thresholds.min_tokens} AND n_texts < n_tokens"
    )
    return candidates.selectExpr(
        *tokens.columns, "n_texts > 0 AS has_text", "token = leader AS leads"
    )


def _assign_page_classes(outlines: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return each page's ``classes`` (hashed as ``shape``) and the subset with text, ``frame`` (hashed as ``layout``)."""
    # A page contains either all tokens of a class or none, so joining on the representative token is enough.
    page_classes = outlines.selectExpr(
        "scope", "page", "explode(tokens.token) AS token"
    ).join(representatives, ["scope", "token"])
    class_set_aggs = {
        "classes": "sort_array(collect_set(class_id))",
        "frame": "sort_array(collect_set(if(has_text, class_id, NULL)))",
    }
    return aggregate(page_classes, ["scope", "page"], class_set_aggs).selectExpr(
        "*", "xxhash64(scope, classes) AS shape", "xxhash64(scope, frame) AS layout"
    )


def _build_layout_scopes(
    host_result: _InferenceResult, thresholds: SupportThresholds
) -> DataFrame:
    """For hosts with multiple layouts, map each ``page`` to the ``layout`` scopes it is used in, with a ``member`` key.

    A page whose combination of classes is too rare is grouped with all pages containing its rarest class, preferring
    one that failed host-level validation. Those other pages only add support, so they get a surrogate key.
    """
    multi_layout_hosts = aggregate(
        host_result.members, ["scope"], {"mixed": "min(layout) != max(layout)"}
    ).where("mixed")
    members = materialize(
        host_result.members.join(multi_layout_hosts, "scope", "semi").select(
            "scope", "page", "frame", "layout"
        )
    )
    frequent_layouts = aggregate(members, ["layout"], {"n": "count(1)"}).where(
        f"n >= {thresholds.min_pages}"
    )
    frequent_layout_pages = members.join(frequent_layouts, "layout", "semi").selectExpr(
        "page", "layout", "page AS member"
    )

    page_classes = members.selectExpr(
        "scope", "page", "layout", "explode(frame) AS class_id"
    )
    fallback_classes = page_classes.join(frequent_layouts, "layout", "anti").join(
        host_result.classes, ["scope", "class_id"]
    )
    fallback_aggs = {
        "class_id": "min(struct(valid, n_pages, class_id)).class_id",
        "member": "min(page)",
    }
    rare_layout_pages = materialize(
        aggregate(fallback_classes, ["scope", "page"], fallback_aggs)
    )
    related_pages = page_classes.join(
        rare_layout_pages, ["scope", "class_id"], "semi"
    ).join(rare_layout_pages, ["scope", "class_id", "page"], "left")
    member_expr = "coalesce(member, xxhash64(page, class_id)) AS member"
    return frequent_layout_pages.unionByName(
        related_pages.selectExpr(
            "page", "xxhash64(class_id, scope) AS layout", member_expr
        )
    )


def _collect_shape_templates(tokens: DataFrame, *fields: str) -> _ShapeTemplates:
    shape_entries = aggregate(
        tokens, ["shape"], {"entries": f"collect_list(struct({', '.join(fields)}))"}
    )
    shape_entries, metrics = materialize_with_metrics(
        shape_entries, n_tokens="sum(size(entries))"
    )
    return _ShapeTemplates(
        shape_entries.selectExpr("shape", "struct(shape, entries) AS template"),
        metrics["n_tokens"] or 0,
    )


def _join_templates(
    pages: DataFrame, shapes: DataFrame, templates: _ShapeTemplates, output_col: str
) -> DataFrame:
    """Join each page to its shape's template. To avoid skew, pages are only shuffled by page key, never by shape."""
    template_rows = templates.rows.withColumnRenamed("template", output_col)
    if templates.n_tokens <= broadcast_rows(pages.sparkSession):
        return (
            pages.join(shapes, "page", "left")
            .join(F.broadcast(template_rows), "shape", "left")
            .drop("shape")
        )
    salted_shapes = with_columns(shapes, {"salt": hash_salt("page")})
    replicated_templates = (
        salted_shapes.select("shape", "salt")
        .distinct()
        .join(template_rows.hint("merge"), "shape")
    )
    return pages.join(
        salted_shapes.join(replicated_templates, ["shape", "salt"])
        .select("page", output_col)
        .hint("merge"),
        "page",
        "left",
    )


def _parse_outline_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = [parse_page(html or "") for html in batch["html"].to_pylist()]
        columns = [
            batch["scope"],
            batch["page"],
            list(map(_count_tokens, pages)),
            list(map(_build_tag_events, pages)),
        ]
        yield pa.record_batch(columns, schema=_OUTLINE_SCHEMA)


def _count_tokens(nodes: list[Node]) -> list[tuple[int, int, int, int, bool]]:
    totals = {}
    for node in nodes:
        _, count, prose, links, _ = totals.get(node.token, (0, 0, 0, 0, False))
        totals[node.token] = (
            node.token,
            count + 1,
            prose + node.prose,
            links + node.links,
            not node.tag,
        )
    return list(totals.values())


def _build_tag_events(nodes: list[Node]) -> list[int]:
    """Return the tokens in document order, encoding each closing tag as the bitwise complement of its element's token."""
    events, open_elements = [], []
    for index, node in enumerate(nodes):
        while open_elements and open_elements[-1].end <= index:
            events.append(~open_elements.pop().token)
        events.append(node.token)
        if node.tag:
            open_elements.append(node)
    return events + [~node.token for node in reversed(open_elements)]


def _validate_class_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), _PAGES_PER_BATCH):
            batch, results = input_batch.slice(offset, _PAGES_PER_BATCH), set()
            pages = zip(
                batch["scope"].to_pylist(),
                batch["events"],
                decode_templates(batch["template"]),
            )
            for scope, events, template in pages:
                results.update(
                    (scope, *result)
                    for result in _validate_page_classes(
                        events.values.to_numpy().tolist(), template
                    )
                )
            if results:
                yield pa.record_batch(
                    [list(column) for column in zip(*results)],
                    schema=_VALIDATION_SCHEMA,
                )


def _validate_page_classes(
    events: list[int], template: dict[int, dict]
) -> Iterator[tuple[int, int, bool]]:
    """For each class on a page, yield its id, a hash of its token order, and whether it is properly ordered and nested."""
    entries = [
        (event, entry)
        for event in events
        if (entry := template.get(max(event, ~event)))
    ]
    events_by_class = defaultdict(list)
    for event, entry in entries:
        events_by_class[entry["n_pages"], entry["class_id"]].append(event)
    patterns = {
        key: list(dict.fromkeys(class_events))
        for key, class_events in events_by_class.items()
    }
    invalid = {
        key
        for key, class_events in events_by_class.items()
        if class_events != patterns[key] * (len(class_events) // len(patterns[key]))
    }

    # A nested instance must end before the enclosing one continues. Otherwise the rarer class is treated as spurious.
    open_classes, event_counts = [], Counter()
    for _, entry in entries:
        if (key := (entry["n_pages"], entry["class_id"])) in invalid:
            continue
        if event_counts[key] % len(patterns[key]) == 0:
            open_classes.append(key)
        event_counts[key] += 1
        while key not in invalid and open_classes[-1] != key:
            invalid.add(rarer_key := min(key, open_classes[-1]))
            open_classes.remove(rarer_key)
        if key not in invalid and event_counts[key] % len(patterns[key]) == 0:
            open_classes.pop()
    for key, pattern in patterns.items():
        yield key[1], hash(tuple(pattern)), key not in invalid
