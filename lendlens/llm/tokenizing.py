"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendlens.llm.words import mix64

ID_TYPE = np.dtype("<u4")

# Bytes of text per `Encoder.encode` call. Larger batches benefit more from word deduplication.
BATCH_BYTES = 1 << 21

# The word cache has 2 ** 20 slots of 64 bytes. The rare words that exceed a slot are not cached.
_CACHE_BITS = 20
_WORD_BYTES, _WORD_IDS = 24, 9
_SLOT_DTYPE = np.dtype(
    [
        ("word", f"S{_WORD_BYTES}"),
        ("size", "u2"),
        ("count", "u2"),
        ("ids", ID_TYPE, _WORD_IDS),
    ]
)

_WORD_BATCH_SIZE = 256
_MARKER = b" ~ "
_PROBE_TEXT = "It's  a\ttest, of 12 \n words . (Größe!)".encode()


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(counts, dtype=np.int64)), ids
    )


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids. A new word evicts the entry in its slot.

    Each slot stores the full word, so a collision causes a cache miss but never incorrect ids.
    """

    def __init__(self, tokenize: Callable[[tuple[bytes, ...]], pa.LargeListArray]):
        self._tokenize = tokenize
        self._slots = np.zeros(1 << _CACHE_BITS, _SLOT_DTYPE)

    def ids_of(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return token ids for distinct words, calling the tokenizer on cache misses."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(words).to_numpy()
        keys = word_bytes.astype(_SLOT_DTYPE["word"])
        key_chunks = keys.view(np.uint64).reshape(len(keys), _WORD_BYTES // 8).T
        hashes = reduce(lambda acc, chunk: mix64(acc + chunk), key_chunks, np.uint64(0))
        slot_indices = (hashes >> (64 - _CACHE_BITS)).astype(np.intp)
        slots = self._slots.take(slot_indices)
        is_hit = (slots["word"] == keys) & (slots["size"] == sizes)

        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        counts = slots["count"][hits]
        hit_ids = _id_lists(
            slots["ids"][hits][np.arange(_WORD_IDS) < counts[:, None]], counts
        )
        miss_id_batches = map(
            self._tokenize, batched(word_bytes[misses], _WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays([hit_ids, *miss_id_batches])
        self._store(slot_indices[misses], keys[misses], sizes[misses], ids[len(hits) :])
        return ids.take(np.argsort(np.append(hits, misses), kind="stable"))

    def _store(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        sizes: np.ndarray,
        ids: pa.LargeListArray,
    ) -> None:
        counts = ids.value_lengths().to_numpy()
        fits = (sizes <= _WORD_BYTES) & (counts <= _WORD_IDS)
        slots = np.zeros(fits.sum(), _SLOT_DTYPE)
        slots["word"], slots["size"], slots["count"] = (
            keys[fits],
            sizes[fits],
            counts[fits],
        )
        slots["ids"][np.arange(_WORD_IDS) < counts[fits, None]] = ids.filter(
            fits
        ).flatten()
        self._slots.put(slot_indices[fits], slots)


class Encoder:
    """Encoder that matches the tokenizer's output exactly, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of
    its words' ids. Most words repeat, so their ids are served from a bounded cache. Other
    tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str, encode_special_tokens: bool = False):
        # Each task has one core, so disable the tokenizer's own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = encode_special_tokens
        self._cache = _WordCache(self._tokenize_words)
        self._marker, text_ids, *word_ids = self._tokenize(
            [_MARKER, _PROBE_TEXT, *_PROBE_TEXT.split()]
        ).to_pylist()
        self._ignores_spacing = len(self._marker) == 1 and text_ids == list(
            chain(*word_ids)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return flat ids and counts per text."""
        if self._ignores_spacing:
            split = pc.ascii_split_whitespace(
                texts.cast(pa.large_binary()).view(pa.large_string())
            )
            words = split.flatten().view(pa.large_binary()).dictionary_encode()
            ids = self._cache.ids_of(words.dictionary).take(words.indices)
            offsets = ids.offsets.to_numpy()[split.offsets.to_numpy()]
        else:
            ids = self._tokenize(texts.to_pylist())
            offsets = ids.offsets.to_numpy()
        return (
            np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _tokenize_words(self, words: Sequence[bytes]) -> pa.LargeListArray:
        """Tokenize words as one marker-delimited text, which is much faster than one at a time.

        Falls back to tokenizing each word separately if the marker's id appears anywhere else.
        """
        ids = self._tokenize([_MARKER.join(words)]).flatten().to_numpy()
        markers = np.flatnonzero(ids == self._marker[0])
        if len(markers) != len(words) - 1:
            return self._tokenize(words)
        return _id_lists(
            np.delete(ids, markers), np.diff(markers, prepend=-1, append=len(ids)) - 1
        )

    def _tokenize(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, encode_special_tokens: bool = False) -> Encoder:
    """Return this Python worker's encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer_json, encode_special_tokens)
