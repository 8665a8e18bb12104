"""Executor-side substring deduplication: range-partition suffixes into buckets and search each one.

Shuffling every suffix with its first ``width`` bytes would multiply the corpus size by that width.
Instead, each suffix is keyed by the bytes at its *anchor* (minimizer), the position near its start
with the lowest hash. Suffixes with the same first ``width`` bytes get the same key, and consecutive
suffixes usually share an anchor, so they are shuffled together as one *run* of text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext

from lendlens.llm.rows import ROW_KEY_COLUMNS, Batches
from lendlens.llm.suffix_sort import WORD_BYTES, SortedRuns, TextBuffer
from lendlens.llm.words import mix64

MAX_WIDTH = 1 << 14

SHUFFLE_BLOCK_SCHEMA = "bucket int, runs binary, content binary"
SPAN_SCHEMA = "row_id long, row_digest long, start int, end int, content binary"

_RUN_DTYPE = np.dtype(
    [
        ("row_id", "<i8"),
        ("row_digest", "<i8"),
        ("start", "<i4"),
        ("length", "<u2"),
        ("lead", "<u2"),
        # Number of bytes from the start that are known to be duplicates before sorting.
        ("periodic", "<i4"),
        # Whether runs with this key are spread across multiple buckets.
        ("straddles", "?"),
    ]
)

# Scores pack a hash in the high 16 bits and a position in the low 16, so the leftmost wins ties.
_PLACES = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 18
_SHUFFLE_BLOCK_BYTES = 1 << 25


@dataclass(frozen=True)
class SuffixKeyScheme:
    """Derives a ``key_length``-byte partition key from the first ``width`` bytes of a suffix."""

    width: int
    key_length: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per suffix."""
        return self.width - self.key_length + 1

    @property
    def bytes_per_suffix(self) -> float:
        """The expected shuffle bytes per suffix, before compression."""
        return 1 + 2 * (self.width - 1 + _RUN_DTYPE.itemsize) / (self.choices + 1)

    def anchors(self, content: bytes) -> np.ndarray:
        """Return the anchor offset of every suffix that is at least ``width`` bytes long."""
        n_suffixes = len(content) - self.width + 1
        step = _PLACES - self.choices
        anchors = np.empty(max(n_suffixes, 0), np.int32)
        positions = np.arange(_PLACES, dtype=np.uint32)
        for offset in range(0, n_suffixes, step):
            size = min(step, n_suffixes - offset) + self.choices - 1
            half_words = np.ndarray(
                size + WORD_BYTES // 2, "<u4", content, offset, strides=(1,)
            ).copy()
            hashes = (
                half_words[:size] * np.uint32(0x9E3779B1)
                + half_words[WORD_BYTES // 2 :]
                + np.uint32(1)
            )
            hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA77)
            min_scores = hashes & np.uint32(0xFFFF0000) | positions[:size]
            window = 1
            while window < self.choices:
                shift = min(window, self.choices - window)
                min_scores = np.minimum(min_scores[:-shift], min_scores[shift:])
                window = window + shift
            anchors[offset : offset + len(min_scores)] = (
                min_scores & np.uint32(0xFFFF)
            ) + offset
        return anchors

    def keys(self, content: bytes, anchors: np.ndarray) -> np.ndarray:
        """Return the key at each anchor as a sortable byte string."""
        keys = sliding_window_view(np.frombuffer(content, np.uint8), self.key_length)[
            anchors
        ]
        return keys.view(f"S{self.key_length}").ravel()


def sample_keys(batches: Batches, keying: SuffixKeyScheme) -> Batches:
    """Compute the ``key`` of each sampled suffix from its first ``width`` bytes."""
    for batch in batches:
        content = b"".join(batch.column(0).to_pylist())
        anchors = keying.anchors(content)[:: keying.width].tolist()
        keys = [content[anchor : anchor + keying.key_length] for anchor in anchors]
        yield pa.record_batch({"key": pa.array(keys, pa.binary())})


def deal(batches: Batches, keying: SuffixKeyScheme, splitters: Broadcast) -> Batches:
    """Split passages into runs and range-partition them by key into compressed shuffle blocks.

    A key that equals several splitters is a hot key, too frequent for one bucket. Its runs are
    salted with `_salts` to spread them across all the buckets between those splitters.
    """
    runs = []
    buckets = []
    contents = []
    buffered_bytes = 0
    for new_runs, keys, new_contents in (
        chunk for batch in batches for chunk in _cut(batch, keying)
    ):
        base_buckets = np.searchsorted(splitters.value, keys, "left")
        n_equal = np.searchsorted(splitters.value, keys, "right") - base_buckets
        new_runs["straddles"] = n_equal > 1
        runs.append(new_runs)
        buckets.append(base_buckets + _salts(new_runs) % np.maximum(n_equal, 1))
        contents += new_contents
        buffered_bytes += int(new_runs["length"].sum())
        if buffered_bytes >= _SHUFFLE_BLOCK_BYTES:
            yield _build_shuffle_blocks(
                np.concatenate(runs), np.concatenate(buckets), contents
            )
            runs = []
            buckets = []
            contents = []
            buffered_bytes = 0
    if contents:
        yield _build_shuffle_blocks(
            np.concatenate(runs), np.concatenate(buckets), contents
        )


def _salts(runs: np.ndarray) -> np.ndarray:
    """Hash each run's row key with the partition ID, which distinguishes duplicate rows.

    A retried task may read its rows in a different order and split them into different runs. It
    must still send every suffix to the same bucket, or a suffix delivered twice would match itself.
    """
    task_context = TaskContext.get()
    salts = np.full(
        len(runs), task_context.partitionId() if task_context else 0, np.uint64
    )
    for name in ROW_KEY_COLUMNS:
        salts = mix64(mix64(salts) + runs[name].view(np.uint64))
    return (salts >> 1).astype(np.int64)


def _cut(
    batch: pa.RecordBatch, keying: SuffixKeyScheme
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Split a batch of passages into runs, yielding (runs, keys, contents) in bounded chunks."""
    passages = batch["content"].cast(pa.large_binary())
    _, offsets, data = passages.buffers()
    bounds = np.frombuffer(offsets, np.int64)[passages.offset :][: len(passages) + 1]
    columns = {name: batch[name].to_numpy() for name in (*ROW_KEY_COLUMNS, "start")}
    overlap = keying.width - 1
    breaks = np.union1d(bounds, bounds - overlap)
    for chunk_start in range(bounds[0], bounds[-1] - overlap, _SUFFIX_BATCH_SIZE):
        chunk_end = min(chunk_start + _SUFFIX_BATCH_SIZE, bounds[-1] - overlap)
        content = data[chunk_start : chunk_end + overlap].to_pybytes()
        anchors = keying.anchors(content)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            breaks[slice(*np.searchsorted(breaks, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(anchors)) + overlap
        rows = np.searchsorted(bounds, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + ends <= bounds[rows + 1]
        starts, ends, rows = starts[in_bounds], ends[in_bounds], rows[in_bounds]

        keep_indices, periodic_lengths = _collapse_repeats(
            TextBuffer(content), starts, ends, rows
        )
        starts, ends, rows = (
            starts[keep_indices],
            ends[keep_indices],
            rows[keep_indices],
        )
        runs = np.zeros(len(starts), _RUN_DTYPE)
        for name, values in columns.items():
            runs[name] = values[rows]
        runs["start"] += chunk_start + starts - bounds[rows]
        runs["length"], runs["lead"] = ends - starts, anchors[starts] - starts
        runs["periodic"] = periodic_lengths
        contents = [
            content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        yield runs, keying.keys(content, anchors[starts]), contents


def _collapse_repeats(
    text: TextBuffer, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate consecutive identical runs within each row.

    Periodic text, such as a long line of dashes, produces one run per period. Returns the index of
    the first run in each sequence and the number of bytes the sequence spans (0 for a single run).
    """
    lengths = ends - starts
    candidates = np.flatnonzero((np.diff(lengths) == 0) & (np.diff(rows) == 0)) + 1
    is_repeat = np.zeros(len(starts) + 1, bool)
    is_repeat[candidates] = (
        text.common_prefixes(starts, ends, candidates - 1, candidates)
        == lengths[candidates]
    )
    bounds = np.flatnonzero(~is_repeat)
    first_runs = bounds[:-1]
    last_runs = bounds[1:] - 1
    return first_runs, np.where(
        last_runs > first_runs, ends[last_runs] - starts[first_runs], 0
    )


def _build_shuffle_blocks(
    runs: np.ndarray, buckets: np.ndarray, contents: list[bytes]
) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=3).compress
    order = np.argsort(buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
    groups = np.split(order, bucket_starts[1:])
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "runs": [compress(runs[group].tobytes()) for group in groups],
            "content": [
                compress(b"".join([contents[i] for i in group.tolist()]))
                for group in groups
            ],
        }
    )


def search_bucket(batches: Batches, keying: SuffixKeyScheme) -> Batches:
    """Sort one bucket and yield its duplicate spans and any passages it cannot resolve locally.

    Spans have null ``content``. The passages are the distinct runs of keys salted across buckets.
    """
    headers, contents = [], []
    for batch in batches:
        headers += map(zstandard.decompress, batch["runs"].to_pylist())
        contents += map(zstandard.decompress, batch["content"].to_pylist())
    if not headers:
        return
    runs = np.frombuffer(b"".join(headers), _RUN_DTYPE)
    text = TextBuffer(*contents)
    contents.clear()
    lengths = runs["length"].astype(np.int64)
    anchor_offsets = runs["lead"].astype(np.int64)
    sorted_runs = SortedRuns(
        text, lengths, anchor_offsets, keying.width, keying.key_length
    )

    periodic = runs[runs["periodic"] > 0]
    yield _build_span_batch(
        periodic, periodic["start"], periodic["start"] + periodic["periodic"]
    )
    anchors = runs["start"] + anchor_offsets
    for matches in (
        sorted_runs.neighbour_matches(),
        sorted_runs.distant_matches(~runs["straddles"]),
    ):
        for matched, rel_starts, rel_ends in matches:
            yield _build_span_batch(
                runs[matched],
                anchors[matched] + rel_starts,
                anchors[matched] + rel_ends,
            )

    distinct = sorted_runs.distinct()
    unresolved = distinct[runs["straddles"][distinct]]
    bounds = np.append(0, np.cumsum(lengths))
    passages = [
        bytes(text.content[bounds[run] : bounds[run + 1]]) for run in unresolved
    ]
    starts = runs["start"][unresolved]
    yield _build_span_batch(
        runs[unresolved], starts, starts + lengths[unresolved], passages
    )


def _build_span_batch(
    runs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    passages: list[bytes] | None = None,
) -> pa.RecordBatch:
    columns = {name: np.ascontiguousarray(runs[name]) for name in ROW_KEY_COLUMNS}
    columns |= {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    content = (
        pa.array(passages, pa.binary())
        if passages
        else pa.nulls(len(runs), pa.binary())
    )
    return pa.record_batch({**columns, "content": content})
