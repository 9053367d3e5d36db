"""Encode text as token IDs using a ``tokenizers`` file, caching each distinct word per Python worker."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    bounded_spans,
    flatten_bytes,
    lengths_to_offsets,
)
from foresift.llm.common.words import is_space

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48
_BYTES_PER_CALL = 2**13
# UTF-8 encoded Latin-1 letters with an optional leading space.
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"

# Fall back to whole-text encoding if encoding this probe word by word gives different IDs.
_PROBE_TEXT = "It's a test, isn't it.\n\nTwo  blanks \t\n é Über CamelCase.  12,5 x... U.S.A., a.b,c\r\n (end) 東京 . "


def _byte_class(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_class(string.ascii_letters.encode())
_VISIBLE = _byte_class(range(0x21, 0x7F))
# ASCII letters, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_WORD_START = _LETTER | _byte_class([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets no token crosses: before whitespace next to a word, and between a letter and ``.`` or ``,``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(is_space(data[1:-1])) + 1
    is_boundary[space_idx] = (
        _VISIBLE[data[space_idx - 1]] | _WORD_START[data[space_idx + 1]]
    )
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_idx] = _LETTER[data[punct_idx - 1]]
    # Ignore boundaries at a text's last byte, because the lookahead byte belongs to the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingWordEncoder:
    """Encoder that produces the same IDs as whole-text encoding but calls the tokenizer only for uncached words."""

    def __init__(self, definition: str, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.spelling = ["\0", *(self._as_piece(chr(code)) for code in range(1, 256))]
        self.spelling[ord(" ")] = self._as_piece(" a").removesuffix(self._as_piece("a"))
        self.by_word = True
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " and \n\n".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids
        self.known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets) if self.by_word else np.unique(offsets)
        )
        words = binary_column(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.dtype),
            id_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        sizes = np.diff(flatten_bytes(distinct_words)[1])
        encoded = [pa.array(list(map(self.known.get, words)), pa.binary())]
        misses = np.flatnonzero(encoded[0].is_null())
        is_plain = (
            np.array(pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD))
            & self.by_word
        )
        take_idx = np.arange(len(words))
        for indices, tokenize in (
            (misses[is_plain], self._tokenize_plain),
            (misses[~is_plain], self._tokenize),
        ):
            for start, end in bounded_spans(sizes[indices], _BYTES_PER_CALL):
                encoded.append(tokenize(words[indices[start:end]]))
        take_idx[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(encoded).take(take_idx)
        cacheable = misses[sizes[misses] <= _MAX_CACHED_WORD_LENGTH]
        self.known.update(
            zip(
                words[cacheable],
                ids.take(cacheable).to_numpy(zero_copy_only=False),
                strict=True,
            )
        )
        return ids

    def _tokenize(self, words: np.ndarray) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return binary_column(
            np.array(encoding.ids, self.dtype), lengths_to_offsets(lengths)
        )

    def _tokenize_plain(self, words: np.ndarray) -> pa.Array:
        """Pass plain words directly to the model. Each is one pre-token, and pre-tokenisation dominates runtime."""
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for piece in b"\0".join(words).decode().translate(self.spelling).split("\0"):
            ids += [token.id for token in tokenize(piece)]
            offsets.append(len(ids))
        return binary_column(np.array(ids, self.dtype), np.array(offsets))

    def _as_piece(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pretokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            "".join(piece for piece, _ in pretokenizer.pre_tokenize_str(text))
            if pretokenizer is not None
            else text
        )


class DocumentTokenizer:
    """Tokenizer that encodes texts without special tokens and appends ``end_id`` to each.

    ``file`` is read on the driver and broadcast, so executors need no local copy. Relative paths resolve against
    ``folder``, falling back to ``$TOKENIZER_DIR``. IDs are little-endian uint16 or uint32, based on vocabulary size.
    """

    def __init__(
        self, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ):
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file
        ).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the ``text`` column within a task, yielding size-bounded batches with their token IDs and offsets."""
        # Workers reuse broadcast values across a stage's tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingWordEncoder(
                worker_state["definition"], self.dtype
            )
        for batch in rebatch_by_bytes(batches, "text"):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
