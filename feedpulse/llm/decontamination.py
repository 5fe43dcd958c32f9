"""Benchmark decontamination of training data, using only built-in Spark functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Corpus windows are probed map-side,
and only the candidate matches are shuffled for exact verification.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching
therefore ignores ASCII case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from feedpulse.execution import (
    materialize,
    materialize_and_maybe_broadcast,
    union_by_name,
    with_columns_no_pushdown,
)
from feedpulse.llm.frames import require_positive, salted_join
from feedpulse.llm.hash_sets import MAX_ROWS, BloomFilter

# Regex character class for words. Ranges are tested in order, so the most common comes first.
_WORD_CHARS = r"a-z0-9A-Z\x{80}-\x{10FFFF}"

_MAX_BROADCAST_BYTES = 2**25
_ROW_OVERHEAD_BYTES = 48

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_set_rows: int = MAX_ROWS,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is any ``window_words`` consecutive
    words of an item; a shorter item is a single window, and an item without words has none. Returns
    one row per row of ``docs`` with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the sorted
    matching ``item_ids``, and the ``spans`` of matched words (0-based ``start`` and ``length``).

    The broadcast Bloom filter has at most ``max_set_rows`` rows of 16 bytes. A benchmark with more
    windows produces more false positives to verify, but the same result.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents each
    get a result row, and items that share an id are treated as one. Documents with a null id are
    dropped; items with a null id still match but are omitted from ``item_ids``. Other columns are
    ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no matches.
    """
    require_positive(window_words=window_words, max_set_rows=max_set_rows)
    items = materialize(
        benchmark.select("item_id", normalized_words("text").alias("words"))
    )
    window_length = least(size("words"), lit(window_words))
    (lengths,) = (
        items.filter(window_length > 0)
        .agg(sort_array(collect_set(window_length)))
        .first()
    )
    lengths = lengths or [window_words]
    windows = _hash_windows(items, lengths).filter(
        _is_full_window() & (col("length") == window_length)
    )
    windows = materialize(
        windows.select("item_id", "hash", _window_phrase()).distinct()
    )
    num_windows, phrase_bytes = windows.agg(
        count("*"), F.sum(octet_length("phrase"))
    ).first()

    bloom_filter = BloomFilter(
        windows, col("hash"), max_set_rows if num_windows > max_set_rows else None
    )
    scanned = materialize(_scan_for_candidates(docs, bloom_filter, lengths))
    candidates = scanned.filter(col("phrase").isNotNull()).groupBy(
        *_DOCUMENT_KEY, "phrase", "length"
    )
    candidates = candidates.agg(collect_set("start").alias("starts"))
    findings = _verify_candidates(
        candidates,
        windows.select("phrase", "item_id"),
        _can_broadcast(num_windows, phrase_bytes),
    )

    word_counts = scanned.filter(col("n_words").isNotNull()).select(
        *_DOCUMENT_KEY, "n_words"
    )
    return word_counts.join(findings, _DOCUMENT_KEY, "left").select(
        *_DOCUMENT_KEY,
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_share: float = 0.5,
    max_cuts: int = 3,
) -> DataFrame:
    """Remove every benchmark window from the ``text`` of ``docs``, preserving all columns.

    Documents with more than ``max_share`` of their words matched are dropped; the rest have the
    matched words removed. Removing a span makes its neighbors adjacent, which can create a new
    match. Only the edited documents are therefore rescanned, and any that are still contaminated
    after ``max_cuts`` passes are dropped.

    Null ids and texts are handled as in ``remove_contaminated_spans``.
    """
    require_positive(max_cuts=max_cuts)

    def find_leaks(rows: DataFrame) -> DataFrame:
        return materialize(
            find_contamination(rows, benchmark, window_words).filter("n_hit > 0")
        )

    leaks = find_leaks(docs)
    clean_docs = drop_contaminated(docs, leaks)
    edited_docs = _join_findings(
        docs, leaks.filter(~_exceeds_hit_share(max_share)), "left_semi"
    )
    for _ in range(max_cuts):
        edited_docs = materialize(remove_contaminated_spans(edited_docs, leaks))
        leaks = find_leaks(edited_docs)
        if leaks.isEmpty():
            return union_by_name(clean_docs, edited_docs)
    return union_by_name(clean_docs, drop_contaminated(edited_docs, leaks))


def count_leaks_per_item(benchmark: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the number of matching ``findings`` rows and their minimum ``doc_id`` per ``item_id``.

    Items with ``n_documents`` 0 are safe for evaluating a model trained on the unmodified corpus.
    Items that share an id are treated as one, and those with a null id are dropped.
    """
    occurrences = findings.select(explode("item_ids").alias("item_id"), "doc_id")
    per_item = union_by_name(benchmark.select("item_id").dropna(), occurrences).groupBy(
        "item_id"
    )
    return per_item.agg(
        count("doc_id").alias("n_documents"), F.min("doc_id").alias("doc_id")
    )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, max_share: float = 0.0
) -> DataFrame:
    """Drop documents with more than ``max_share`` of their words matched, preserving all columns.

    ``findings`` is the output of ``find_contamination`` for ``docs``. Rows with a null id were not
    checked and are also dropped.
    """
    return _join_findings(
        docs, findings.filter(_exceeds_hit_share(max_share)), "left_anti"
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the matched words from each document's ``text``, preserving all columns.

    ``findings`` is the output of ``find_contamination`` for ``docs``. Each word is removed with its
    trailing separators; everything else is unchanged, including null texts. Rows with a null id
    were not checked and are dropped.
    """
    doc_spans = (
        findings.filter("n_hit > 0")
        .select(*_DOCUMENT_KEY, "spans")
        .dropDuplicates(_DOCUMENT_KEY)
    )
    doc_spans = materialize(doc_spans)
    if _can_broadcast(
        *doc_spans.agg(count("*"), F.sum(size("spans")) * _ROW_OVERHEAD_BYTES).first()
    ):
        doc_spans = broadcast(doc_spans)
    text = col("document.text")
    spans = col("spans")
    words = regexp_extract_all(text, lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0)
    joined = _wrap_with_key(docs).join(doc_spans, _DOCUMENT_KEY, "left")
    joined = with_columns_no_pushdown(joined, words=when(spans.isNotNull(), words))

    def text_before_span(span_index: Column) -> Column:
        previous_span = get(spans, span_index - 1)
        start = zeroifnull(previous_span["start"] + previous_span["length"])
        stop = coalesce(get(spans, span_index)["start"], size("words"))
        return array_join(F.slice("words", start + 1, stop - start), "")

    prefix = regexp_extract(text, f"^[^{_WORD_CHARS}]*", 0)
    cleaned_text = concat_ws(
        "", prefix, transform(sequence(lit(0), size(spans)), text_before_span)
    )
    cleaned_doc = col("document").withField(
        "text", when(spans.isNull(), text).otherwise(cleaned_text)
    )
    return joined.select(inline(array(cleaned_doc)))


def normalized_words(text: Column | str) -> Column:
    """Tokenize a text into words with A-Z lowercased. A null text yields an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[{_WORD_CHARS}]+"), 0)


def _scan_for_candidates(
    docs: DataFrame, bloom_filter: BloomFilter, lengths: Sequence[int]
) -> DataFrame:
    """Emit each document's ``n_words`` and one row per candidate ``phrase``, in a single pass."""
    tokenized = _wrap_with_key(docs).select(
        *_DOCUMENT_KEY, normalized_words("document.text").alias("words")
    )
    probed = bloom_filter.probe(
        _hash_windows(tokenized, lengths), col("hash"), "is_hit"
    )
    is_first = (col("start") == 0) & (col("length") == lengths[0])
    is_hit = col("is_hit") & _is_full_window()
    return probed.filter(is_first | is_hit).select(
        *_DOCUMENT_KEY,
        when(is_first, size("words")).cast("long").alias("n_words"),
        when(is_hit, _window_phrase()).alias("phrase"),
        "start",
        "length",
    )


def _hash_windows(tokenized: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return a ``hash`` per ``start`` and ``length``. Some windows run past the end of ``words``.

    Every text gets a row for start 0. Each window's hash extends that of the next shorter window,
    so a start position costs one step per word regardless of the number of lengths. All expressions
    support codegen, so the rows are streamed through a single loop and ``words`` is never copied.
    """
    last_start = greatest(size("words") - lengths[0], lit(0))
    windows = tokenized.withColumn("start", explode(sequence(lit(0), last_start)))
    hash_cols = []
    for prev_length, length in zip([0, *lengths], lengths):
        words = (
            get("words", col("start") + offset) for offset in range(prev_length, length)
        )
        windows = windows.withColumn(
            f"hash_{length}", xxhash64(*hash_cols[-1:], *words)
        )
        hash_cols.append(f"hash_{length}")
    windows = windows.select(
        *tokenized.columns, "start", posexplode(array(*hash_cols)).alias("nth", "hash")
    )
    return windows.withColumn("length", get(lit(list(lengths)), col("nth")))


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return ``n_hit``, ``item_ids`` and ``spans`` for each document with an exact phrase match."""

    def join_on_phrase(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if can_broadcast:
            return rows.join(broadcast(lookup_df), "phrase")
        return salted_join(rows, lookup_df, ["phrase"], "doc_id")

    hits = join_on_phrase(candidates, windows.select("phrase").distinct())
    hits = hits.select(*_DOCUMENT_KEY, "length", explode("starts").alias("start"))
    positions = sequence("start", col("start") + col("length") - 1)
    hit_positions = hits.select(*_DOCUMENT_KEY, explode(positions).alias("position"))
    hit_items = join_on_phrase(
        candidates.select(*_DOCUMENT_KEY, "phrase"), windows
    ).drop("phrase")
    agg_exprs = (
        sort_array(collect_set(name)).alias(f"{name}s")
        for name in ("position", "item_id")
    )
    per_document = (
        union_by_name(hit_positions, hit_items).groupBy(*_DOCUMENT_KEY).agg(*agg_exprs)
    )
    n_hit = size("positions").cast("long")
    spans = _positions_to_spans(col("positions"))
    return per_document.select(
        *_DOCUMENT_KEY, n_hit.alias("n_hit"), "item_ids", spans.alias("spans")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse a sorted array of positions into spans of consecutive values."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first, last - first + 1),
    )
    return spans.cast("array<struct<start: bigint, length: bigint>>")


def _wrap_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row with a non-null id in a ``document`` struct alongside its join key."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("document"),
    )


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    keys = materialize_and_maybe_broadcast(findings.select(*_DOCUMENT_KEY).distinct())
    return _wrap_with_key(docs).join(keys, _DOCUMENT_KEY, how).select("document.*")


def _exceeds_hit_share(share: float) -> Column:
    return col("n_hit") > share * col("n_words")


def _is_full_window() -> Column:
    return col("start") + col("length") <= size("words")


def _window_phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "phrase"
    )


def _can_broadcast(rows: int, content_bytes: int | None) -> bool:
    return rows * _ROW_OVERHEAD_BYTES + (content_bytes or 0) <= _MAX_BROADCAST_BYTES
