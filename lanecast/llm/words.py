"""Vectorised tokenisation and shingling of text batches within a task, without a Python object per word."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from lanecast.models.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_ROW_OVERHEAD_BYTES = 64
# Hashing is vectorised across words, eight bytes at a time. The few long words are hashed individually.
_LOAD_BYTES, _LONG_WORD_BYTES = 8, 32
_LOAD_MASKS = np.array([256**size - 1 for size in range(_LOAD_BYTES + 1)], np.uint64)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if is_separator(character) else character.lower()
        for character in characters
    )


# Translation tables that map word separators to spaces. Both also lowercase ASCII letters.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive slice, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte strings between consecutive offsets, and each slice's index into that dictionary."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams. Those of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``, in text order."""

    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Tokenised texts, as byte ranges of ``data``. The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], split_table: bytes) -> "Words":
        """Tokenise UTF-8 texts using ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``."""
        data = b" ".join([b"", *texts, b" " * _LOAD_BYTES]).translate(split_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        uint64_view = np.ndarray(
            len(self.data) - _LOAD_BYTES + 1, "<u8", self.data, strides=1
        )
        sizes = self.ends - self.starts
        hashes, pending = sizes.view(np.uint64) * HASH_MULTIPLIER, slice(None)
        for offset in range(0, _LONG_WORD_BYTES, _LOAD_BYTES):
            mask = _LOAD_MASKS[np.minimum(sizes[pending] - offset, _LOAD_BYTES)]
            hashes[pending] = _mix_hash(
                hashes[pending] ^ (uint64_view[self.starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(sizes > offset + _LOAD_BYTES)
        hashes[pending] = [
            xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]]) for i in pending
        ]
        return hashes

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct words and their counts."""
        word_bytes = np.frombuffer(self.data.replace(b" ", b""), np.uint8)
        vocabulary, codes = dictionary_encode_slices(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        )
        return vocabulary, np.bincount(codes, minlength=len(vocabulary))

    def of_text(self, index: int, start: int, end: int) -> list[bytes]:
        """Return one text's words from ``start``, which must be in range, up to ``end`` or the end of the text."""
        first = self.bounds[index] + start
        last = min(self.bounds[index] + end, self.bounds[index + 1]) - 1
        return self.data[self.starts[first] : self.ends[last]].split()

    def shingles(self, width: int) -> Shingles:
        """Hash every n-gram of ``width`` words. A non-empty text with fewer words yields a single shingle."""
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        bounds = sizes_to_offsets(counts)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        # Zero-pad between texts so that a short text still fills one shingle.
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width - 1), 0)
        hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = hashes * HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
        text_starts = self.bounds[:-1] + np.arange(len(counts)) * (width - 1)
        return Shingles(
            hashes[np.arange(bounds[-1]) + (text_starts - bounds[:-1])[text_indices]],
            text_indices,
            bounds,
        )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield row chunks of about ``CHUNK_BYTES`` as (other columns, ``text`` as bytes). Null text becomes empty."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // CHUNK_BYTES,
            return_index=True,
        )
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch[start:end]
            texts = chunk["text"].cast(pa.large_binary()).fill_null(b"")
            yield chunk.drop_columns("text"), texts.to_numpy(zero_copy_only=False)


def map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[Sequence[bytes]], Sequence], added_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``added_ddl``. ``func`` must return one array per column."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_ddl)])

    def process_batches(batches: Batches) -> Batches:
        for passthrough, texts in iter_text_chunks(batches):
            yield pa.record_batch(
                [*passthrough.columns, *func(texts)], names=schema.names
            )

    return map_in_arrow(df, process_batches, schema)
