"""Detect benchmark items in a corpus, including variants with changed numbers, names or units.

Documents and items are normalized with `build_templates`, and their token windows are joined by
hash. A passage matches only if it fills the item's slots consistently, which distinguishes a variant
of a question from unrelated text with the same wording. It must also have enough literal words
across all its windows, because placeholders alone match any list of numbers or names.

Before the join, each document is reduced to an *excerpt*: the windows that may be in the benchmark,
without absolute positions or slot values. Duplicates, and documents that share only boilerplate,
have the same excerpt. Excerpts are deduplicated, so a phrase that is common in both the corpus and
the benchmark doesn't cause a many-to-many join explosion.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendlens.llm.bloom import BloomFilter
from lendlens.llm.rows import (
    ROW_KEY_COLUMNS,
    Batches,
    join_on_row_key,
    map_batches,
    row_key,
    slice_by_bytes,
    text_bytes,
    anti_join_on_row_key,
)
from lendlens.llm.templates import SlotType, Template, build_templates
from lendlens.llm.words import Words, expand_ranges, sliding_windows
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import materialize_as_parquet

_WINDOW_SCHEMA = (
    "n_words long, reading int, hash long, token long, first_word long, end_word long, "
    "slots array<struct<type: int, value: long>>, width long, literals array<long>, n_literals long"
)

# The two halves of an excerpt's 128-bit digest.
_EXCERPT_KEY = ["excerpt_high", "excerpt_low"]

# Identifies one template variant (``reading``) of one benchmark item.
_TEMPLATE_KEY = ["item_id", "item_digest", "reading"]

# A single literal among placeholders, as in "3, 5, 7, 9 and 11", would match any enumeration.
_MIN_LITERALS = 2


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: window size in tokens. A shorter item forms a single window. A passage with changed
            slots needs half this many literal words, or all of the item's if it has fewer. An item
            with at most one literal can only match verbatim.
        min_item_tokens: items with fewer tokens are skipped as too common to indicate a leak.
        min_words, min_share: matching windows must cover this many consecutive words of the item,
            or this fraction of all its words.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_words: int = 13
    min_share: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `ROW_KEY_COLUMNS` and ``leaks`` for documents containing ``(item_id, text)`` items.

    A leak has the ``item_id``, the item's ``matched_words``, their ``share``, and whether the match
    is ``verbatim`` (ignoring case and punctuation) or has changed slots. The benchmark can be any
    size: a bounded Bloom filter prunes the windows to possible matches during the corpus scan.
    """
    items = benchmark.select(
        col("item_id").cast("long"), xxhash64("text"), text_bytes()
    )
    extract_fn = partial(_extract_windows, matching=matching, widths=None, wanted=None)
    schema = f"item_id long, item_digest long, {_WINDOW_SCHEMA}"
    item_windows = materialize_as_parquet(
        map_batches(items.distinct(), extract_fn, schema)
    )

    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(item_windows.select("hash"))
    )
    extract_fn = partial(
        _extract_windows, matching=matching, widths=widths, wanted=bloom_filter
    )
    schema = f"row_id long, row_digest long, {_WINDOW_SCHEMA}"
    doc_windows = map_batches(docs.select(*row_key(), text_bytes()), extract_fn, schema)
    excerpts = materialize_as_parquet(_build_excerpts(doc_windows))

    excerpt_windows = (
        excerpts.drop(*ROW_KEY_COLUMNS)
        .distinct()
        .select(*_EXCERPT_KEY, inline("windows"))
    )
    passages = _consistent_passages(_match_windows(excerpt_windows, item_windows))
    leaks = materialize_as_parquet(
        _aggregate_leaks(passages.where(_has_enough_literals(matching)), matching)
    )
    return salted_join(
        excerpts.drop("windows"),
        leaks,
        _EXCERPT_KEY,
        "inner",
        spread_by=ROW_KEY_COLUMNS,
    ).drop(*_EXCERPT_KEY)


def _build_excerpts(doc_windows: DataFrame) -> DataFrame:
    """Collect each document's ``windows`` into a sorted array and add its digest."""
    window = struct(
        "reading", "token", "hash", "slots", (size("literals") > 0).alias("worded")
    )
    excerpts = doc_windows.groupBy(ROW_KEY_COLUMNS).agg(
        sort_array(collect_set(window)).alias("windows")
    )
    return excerpts.withColumns(
        {column: xxhash64(lit(column), "windows") for column in _EXCERPT_KEY}
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join item windows to excerpts, adding the alignment offset (``place``) and ``doc_slots``.

    Placeholder-only windows are compared only at offsets where windows with literals matched. A
    join on hash alone would pair every number sequence in the corpus with each in the benchmark.
    """
    docs = doc_windows.withColumnsRenamed({"token": "doc_token", "slots": "doc_slots"})
    literal_matches = docs.where("worded").join(item_windows, ["reading", "hash"])
    literal_matches = literal_matches.withColumn(
        "place", col("doc_token") - col("token")
    )

    # Wrap the join key in a struct so that null item ids also match.
    template_key = struct(*_TEMPLATE_KEY).alias("template")
    placeholder_windows = item_windows.where(size("literals") == 0).select(
        "*", template_key
    )
    alignments = literal_matches.select(*_EXCERPT_KEY, template_key, "place").distinct()
    expected = alignments.join(placeholder_windows, "template").drop("template")
    expected = expected.withColumn("doc_token", col("place") + col("token"))
    placeholder_matches = expected.join(
        docs.where("NOT worded"), [*_EXCERPT_KEY, "reading", "hash", "doc_token"]
    )
    return literal_matches.unionByName(placeholder_matches)


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _consistent_passages(matched_windows: DataFrame) -> DataFrame:
    """Merge windows with the same alignment into passages, and keep those with consistent slots.

    Each item value must map to a single replacement, and distinct names to distinct replacements.
    """

    def add_replacement(item_slot: Column, doc_slot: Column) -> Column:
        return item_slot.withField("replacement", doc_slot["value"])

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    by_alignment = matched_windows.groupBy(
        *_EXCERPT_KEY, *_TEMPLATE_KEY, "n_words", "n_literals", "place"
    )
    passages = by_alignment.agg(
        _union_arrays(sequence("first_word", col("end_word") - 1)).alias("words"),
        _union_arrays(zip_with("slots", "doc_slots", add_replacement)).alias(
            "fillings"
        ),
        _union_arrays(col("literals")).alias("literals"),
    )
    name_slots = F.filter("fillings", lambda slot: slot["type"] == SlotType.NAME.value)
    return passages.where(
        all_distinct(col("fillings.value")) & all_distinct(name_slots["replacement"])
    )


def _has_enough_literals(matching: MatchConfig) -> Column:
    """Check that a passage is verbatim or has enough literals to rule out a coincidental match."""
    item_threshold = greatest("n_literals", lit(_MIN_LITERALS))
    required_literals = least(item_threshold, lit(matching.window / 2))
    return (col("reading") == 0) | (size("literals") >= required_literals)


def _aggregate_leaks(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Collect ``leaks`` for each excerpt whose passages meet an item's coverage threshold."""
    coverage = passages.groupBy(*_EXCERPT_KEY, "item_id", "item_digest", "n_words").agg(
        array_sort(_union_arrays(col("words"))).alias("words"),
        size(_union_arrays(when(col("reading") == 0, col("words")))).alias(
            "n_verbatim"
        ),
    )
    n_matched = size("words")
    lookahead = matching.min_words - 1
    share = n_matched / col("n_words")
    is_run_start = transform(
        "words", lambda word, i: get("words", i + lookahead) == word + lookahead
    )
    leaked_items = coverage.where(
        array_contains(is_run_start, True) | (share >= matching.min_share)
    )
    leak = struct(
        "item_id",
        n_matched.alias("matched_words"),
        share.alias("share"),
        (n_matched == col("n_verbatim")).alias("verbatim"),
    )
    return leaked_items.groupBy(_EXCERPT_KEY).agg(
        array_sort(collect_list(leak)).alias("leaks")
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``leaks`` from `find_leaks` (empty for clean documents).

    All rows are returned, and identical texts get identical results. Null or empty documents and
    items never match. Duplicate items count once, and an item with a null id is reported with that
    null id. If the benchmark is empty, every document is clean.
    """
    leaks = materialize_as_parquet(find_leaks(docs, benchmark, matching))
    return join_on_row_key(docs, leaks).withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that `flag_leaks` considers clean, unchanged."""
    return anti_join_on_row_key(docs, find_leaks(docs, benchmark, matching))


def _extract_windows(
    batches: Batches,
    matching: MatchConfig,
    widths: Sequence[int] | None,
    wanted: Broadcast | None,
) -> Batches:
    """Extract token windows from batches with two key columns and a text column.

    For benchmark items (``wanted`` is None), emit all windows. For documents, emit only windows of
    the given ``widths`` that pass the broadcast Bloom filter ``wanted``.
    """
    for batch in batches:
        *keys, texts = batch.columns
        for row_slice in slice_by_bytes(texts):
            words = Words(texts[row_slice].to_pylist())
            for reading, template in enumerate(build_templates(words)):
                if wanted is None:
                    text_ids, starts, ends = _item_windows(template, matching)
                else:
                    text_ids, starts, ends = _document_windows(
                        template, widths, wanted.value
                    )
                # Non-verbatim templates only contribute windows that contain slots.
                keep_mask = (reading == 0) | (template.count_slots(starts, ends) > 0)
                if keep_mask.any():
                    selected = text_ids[keep_mask], starts[keep_mask], ends[keep_mask]
                    yield _build_window_batch(
                        [key[row_slice] for key in keys], template, reading, *selected
                    )


def _item_windows(template: Template, matching: MatchConfig) -> tuple[np.ndarray, ...]:
    sizes = np.diff(template.bounds)
    widths = np.minimum(sizes, matching.window)
    counts = np.where(sizes >= max(matching.min_item_tokens, 1), sizes - widths + 1, 0)
    text_ids, starts = expand_ranges(template.bounds[:-1], counts)
    return text_ids, starts, starts + widths[text_ids]


def _document_windows(
    template: Template, widths: Sequence[int], wanted: BloomFilter
) -> np.ndarray:
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        text_ids, starts = sliding_windows(template.bounds, width)
        hits = wanted.passing(template.hash_range(starts, starts + width))
        candidates.append(
            np.stack([text_ids[hits], starts[hits], starts[hits] + width])
        )
    return np.hstack(candidates)


def _build_window_batch(
    keys: list[pa.Array],
    template: Template,
    reading: int,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window, with token positions relative to the text's first window.

    Slot values are only compared for equality, so each is encoded as its first token position.
    ``literals`` holds the window's non-slot positions; ``n_literals`` is the whole text's count.
    """
    origins = template.bounds[1:].copy()
    np.minimum.at(origins, text_ids, starts)
    window_ids, tokens = expand_ranges(starts, ends - starts)
    is_slot = template.slots[tokens] != SlotType.LITERAL.value
    literals = (tokens - origins[text_ids[window_ids]])[~is_slot]
    slot_text_ids = text_ids[window_ids[is_slot]]
    tokens = tokens[is_slot]
    positions_by_value = pd.Series(tokens - origins[slot_text_ids]).groupby(
        [slot_text_ids, template.values(tokens)]
    )
    slot_fields = [
        template.slots[tokens].astype(np.int32),
        positions_by_value.transform("min").to_numpy(np.int64),
    ]
    slot_offsets = np.append(0, np.cumsum(template.count_slots(starts, ends))).astype(
        np.int32
    )
    literal_offsets = (np.append(0, np.cumsum(ends - starts)) - slot_offsets).astype(
        np.int32
    )
    text_starts = template.bounds[text_ids]
    text_ends = template.bounds[text_ids + 1]
    word_bounds = template.first_words[template.bounds]
    columns = {f"key_{index}": key.take(text_ids) for index, key in enumerate(keys)} | {
        "n_words": np.diff(word_bounds)[text_ids],
        "reading": np.full(len(text_ids), reading, np.int32),
        "hash": template.hash_range(starts, ends).view(np.int64),
        "token": starts - origins[text_ids],
        "first_word": template.first_words[starts] - word_bounds[text_ids],
        "end_word": template.first_words[ends] - word_bounds[text_ids],
        "slots": pa.ListArray.from_arrays(
            slot_offsets, pa.StructArray.from_arrays(slot_fields, ["type", "value"])
        ),
        "width": ends - starts,
        "literals": pa.ListArray.from_arrays(literal_offsets, literals),
        "n_literals": text_ends
        - text_starts
        - template.count_slots(text_starts, text_ends),
    }
    return pa.record_batch(columns)
