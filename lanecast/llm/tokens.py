"""Compute exact SentencePiece token counts while skipping most BPE merges.

Two properties are derived from the vocabulary before any text is read. First, no merge can join two bytes that are
never adjacent in any piece, so a text can be split between them into pre-tokens that encode independently. Second, a
vocabulary string that encodes to a single token on its own also does so wherever it is a whole pre-token. Tasks count
those by lookup, and run the merges once for each remaining distinct pre-token.
"""

import os
import sys
from collections.abc import Sequence
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from lanecast.errors import JobError
from lanecast.llm.corpus import DOCUMENTS
from lanecast.llm.words import sizes_to_offsets, dictionary_encode_slices, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Limits on the per-task cache of token counts for encoded pre-tokens.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_BYTES = 48

_SPACE_MARK = "▁"
# The protobuf field normalizer_spec { add_dummy_prefix: false }. Appending it to a model overrides that setting.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class TokenCounter:
    """Token counter for a SentencePiece model. The model must have byte fallback and must not normalise text."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto + _WITHOUT_DUMMY_PREFIX
        tokenizer = SentencePieceProcessor(model_proto=self._model)
        _require_independent_pre_tokens(tokenizer)
        self._prefix = (
            b" "
            if SentencePieceProcessor(model_proto=model_proto).normalize("a") != "a"
            else b""
        )

        special_token_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
        )
        pieces = [
            tokenizer.id_to_piece(token_id).replace(_SPACE_MARK, " ").encode()
            for token_id in range(tokenizer.get_piece_size())
            if not any(is_special(token_id) for is_special in special_token_checks)
        ]
        encodings = tokenizer.encode(pieces, num_threads=1)
        self.whole_tokens = frozenset(
            piece for piece, tokens in zip(pieces, encodings) if len(tokens) == 1
        )
        self._separable = _separable_byte_pairs(pieces)

    @classmethod
    def load(cls, model_path: str | None = None) -> "TokenCounter":
        """Load a model from a file on the driver, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        if model_path is None and "TOKENIZER_DIR" not in os.environ:
            raise JobError("name a SentencePiece model, or set TOKENIZER_DIR")
        return cls(
            Path(
                model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            ).read_bytes()
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text, excluding BOS and EOS tokens."""
        prefixed_texts = [
            text and self._prefix + text.replace(_SPACE_MARK.encode(), b" ")
            for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens, codes = dictionary_encode_slices(data, boundaries)
        return np.diff(
            sizes_to_offsets(self._sizes(pre_tokens)[codes])[
                np.searchsorted(boundaries, text_offsets)
            ]
        )

    def _sizes(self, pre_tokens: np.ndarray) -> np.ndarray:
        counts = np.fromiter(
            map(self._known.get, pre_tokens, repeat(0)), np.int64, len(pre_tokens)
        )
        uncached = pre_tokens[counts == 0].tolist()
        uncached_counts = (
            [len(tokens) for tokens in self._merger.encode(uncached, num_threads=1)]
            if uncached
            else []
        )
        counts[counts == 0] = uncached_counts
        if len(self._known) < len(self.whole_tokens) + _MAX_CACHE_ENTRIES:
            self._known.update(
                entry
                for entry in zip(uncached, uncached_counts)
                if len(entry[0]) <= _MAX_CACHE_KEY_BYTES
            )
        return counts

    @cached_property
    def _known(self) -> dict[bytes, int]:
        return dict.fromkeys(self.whole_tokens, 1)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def _require_independent_pre_tokens(tokenizer: SentencePieceProcessor) -> None:
    non_surrogate_chars = (
        np.r_[1:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    probe = f"  {non_surrogate_chars}  "
    if tokenizer.normalize(probe) != probe.replace(" ", _SPACE_MARK):
        raise JobError(
            "this tokenizer normalises text, so its pre-tokens cannot be counted one by one"
        )
    if not tokenizer.is_byte(tokenizer.piece_to_id("<0x00>")):
        raise JobError(
            "this tokenizer has no byte fallback, so its pre-tokens cannot be counted one by one"
        )


def _separable_byte_pairs(pieces: Sequence[bytes]) -> np.ndarray:
    separable = np.ones((256, 256), bool)
    # Never split before a UTF-8 continuation byte.
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[pair] = False
    return separable.ravel()


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``, without a shuffle.

    Null and empty texts count as 0. Null ids and duplicate rows are counted like any other row, extra columns are
    ignored, and empty input gives empty output.
    """
    counter = TokenCounter.load(model_path)
    docs_with_size = docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    return map_texts(
        docs_with_size, lambda texts: [counter.count(texts)], "n_tokens long"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 4,096-token context window."""
    return count_tokens(DOCUMENTS.read(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )
