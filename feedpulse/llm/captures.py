"""Assemble WARC records into one nested row per capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    monotonically_increasing_id,
    struct,
    when,
)

from feedpulse.execution import materialize, union_by_name
from feedpulse.llm.components import connected_components
from feedpulse.llm.frames import salted_join

_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")
_PAYLOAD_COLUMNS = ("payload_digest", "payload_bytes", "payload")
_RECORD_COLUMNS = (
    "record_id",
    "record_type",
    "refers_to",
    "http_line",
    "headers",
    *_PAYLOAD_COLUMNS,
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``read_warc`` rows into captures by joining on concurrent-to ids across all files.

    Each primary record (response, revisit or resource) defines a capture and supplies its
    ``capture_id``. The output row has ``target_uri``, ``date``, the ``response`` struct, and the
    ``requests`` and ``metadata`` arrays, sorted by record id.

    An auxiliary record (request or metadata) is assigned to, in order of precedence:

    1. a capture that it references or that references it;
    2. the capture of a record that it references;
    3. a capture reachable through any number of auxiliary records, linked in either direction.

    Ties go to the smallest capture id. An unmatched record becomes its own capture with a null
    ``response``.

    Records are deduplicated by id before they are collected into a capture. Records of other types
    or with a null id are dropped, and empty input produces no rows. ``records`` is scanned more
    than once, so materialize it first if it is expensive to compute.
    """
    record_type = col("record_type")
    is_primary = record_type.isin(*_PRIMARY_RECORD_TYPES)
    records = records.filter(
        record_type.isin(*_PRIMARY_RECORD_TYPES, *_AUXILIARY_RECORD_TYPES)
        & col("record_id").isNotNull()
    )
    capture_ids = _resolve_capture_ids(
        records.select("record_id", is_primary.alias("is_answer"), "concurrent_to")
    )

    record_struct = struct(*_RECORD_COLUMNS).alias("part")
    nested_records = records.select(
        "record_id", "record_type", "target_uri", "date", record_struct
    )
    auxiliary_records = nested_records.filter(~is_primary).dropDuplicates(["record_id"])
    primary_first_key = struct(
        (~is_primary).alias("follows"), "record_id", "target_uri", "date"
    )
    captures = (
        union_by_name(
            nested_records.filter(is_primary),
            auxiliary_records.join(capture_ids, "record_id", "left"),
        )
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.min(primary_first_key).alias("lead"),
            first(when(is_primary, col("part")), ignorenulls=True).alias("response"),
            collect_list(when(~is_primary, col("part"))).alias("companions"),
        )
    )
    return captures.select(
        "capture_id",
        "lead.target_uri",
        "lead.date",
        "response",
        _auxiliary_records_of_type("request").alias("requests"),
        _auxiliary_records_of_type("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill each revisit's ``response`` with the payload of the capture that it refers to.

    Adds an ``original`` struct with that capture's id, ``target_uri`` and ``metadata``. It is null
    for all other captures and for revisits whose referenced record is missing, which are otherwise
    left unchanged.
    """
    captures = materialize(captures.drop("original"))
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    originals = captures.filter(~is_revisit).select(
        col("capture_id").alias("wanted"),
        struct("capture_id", "target_uri", "metadata").alias("original"),
        struct(*(f"response.{name}" for name in _PAYLOAD_COLUMNS)).alias("stored"),
    )
    revisits = captures.filter(is_revisit).select(
        struct("*").alias("given"), col("response.refers_to").alias("wanted")
    )
    joined = salted_join(revisits, originals, ["wanted"], "given.capture_id", "left")
    capture_struct = col("given")
    for name in _PAYLOAD_COLUMNS:
        value = coalesce(f"stored.{name}", f"given.response.{name}")
        capture_struct = capture_struct.withField(f"response.{name}", value)
    resolved = joined.withColumn("given", capture_struct).select("given.*", "original")
    return union_by_name(captures.filter(~is_revisit), resolved)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each auxiliary record that can be matched to a capture.

    Many records may reference the same id, such as a crawl log's, so joins are salted against skew.
    """
    refs = records.select(
        "record_id", "is_answer", explode("concurrent_to").alias("other")
    )
    primary_ids = (
        records.filter("is_answer").select(col("record_id").alias("other")).distinct()
    )
    primary_ids = primary_ids.withColumn("capture_id", col("other"))
    auxiliary_refs = refs.filter(~col("is_answer")).drop("is_answer")
    auxiliary_refs = materialize(
        salted_join(auxiliary_refs, primary_ids, ["other"], "record_id", "left")
    )
    primary_refs = (
        refs.filter("is_answer")
        .select("other", "record_id")
        .toDF("record_id", "capture_id")
    )
    direct_matches = union_by_name(
        primary_refs, auxiliary_refs.dropna(subset="capture_id").drop("other")
    )
    direct_matches = direct_matches.groupBy("record_id").agg(
        F.min("capture_id").alias("capture_id")
    )
    unmatched_refs = auxiliary_refs.filter(col("capture_id").isNull()).drop(
        "capture_id"
    )
    if unmatched_refs.isEmpty():
        return direct_matches
    indirect_matches = salted_join(
        unmatched_refs, direct_matches.toDF("other", "fallback"), ["other"], "record_id"
    )
    best_capture_id = coalesce(F.min("capture_id"), F.min("fallback"))
    matches = materialize(
        union_by_name(direct_matches, indirect_matches)
        .groupBy("record_id")
        .agg(best_capture_id.alias("capture_id"))
    )
    auxiliary_ids = records.filter(~col("is_answer")).select("record_id").distinct()
    return union_by_name(
        matches,
        _resolve_transitive_capture_ids(
            auxiliary_ids.join(matches, "record_id", "anti"), unmatched_refs, matches
        ),
    )


def _resolve_transitive_capture_ids(
    unmatched: DataFrame, edges: DataFrame, capture_ids: DataFrame
) -> DataFrame:
    """Assign each connected component of ``unmatched`` records its smallest adjacent capture id."""
    nodes = materialize(unmatched.withColumn("node", monotonically_increasing_id()))
    edges = edges.select("record_id", "other")
    edges = union_by_name(edges, edges.toDF("other", "record_id"))
    edges = materialize(salted_join(edges, nodes, ["record_id"], "other"))
    internal_edges = salted_join(
        edges, nodes.toDF("other", "root"), ["other"], "record_id"
    )
    components = nodes.join(connected_components(internal_edges), "node", "left")
    components = components.select("record_id", coalesce("root", "node").alias("root"))
    adjacent_captures = salted_join(
        edges, capture_ids.toDF("other", "capture_id"), ["other"], "record_id"
    )
    min_capture_id = F.min("capture_id").alias("capture_id")
    adjacent_captures = adjacent_captures.groupBy("record_id").agg(min_capture_id)
    component_captures = (
        adjacent_captures.join(components, "record_id")
        .groupBy("root")
        .agg(min_capture_id)
    )
    return salted_join(components, component_captures, ["root"], "record_id").drop(
        "root"
    )


def _auxiliary_records_of_type(record_type: str) -> Column:
    """Return a capture's auxiliary records of the given type, sorted by record id."""

    def compare_by_id(left: Column, right: Column) -> Column:
        return when(left["record_id"] < right["record_id"], -1).otherwise(1)

    return array_sort(
        F.filter("companions", lambda record: record["record_type"] == record_type),
        compare_by_id,
    )
