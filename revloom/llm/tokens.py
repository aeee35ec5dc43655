"""Tokenize texts with a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across word boundaries, so texts are split at those boundaries, each distinct
fragment is encoded once, and its token ids are cached. This gives the same ids as encoding whole texts
and is several times faster. Other tokenizer types receive whole texts.
"""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from revloom.llm.arrays import bounded_slices, sizes_to_offsets
from revloom.llm.batches import apply_text_udf
from revloom.llm.words import dictionary_encode_slices, raw_bytes

ID_BYTES = 4
REMEMBERED_BYTES = 48 << 20

_ENTRY_OVERHEAD_BYTES = 130
_CHARACTER_BATCH_SIZE = 1 << 15


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tokenizer_path: str) -> Column:
    """Return the token ids of ``text``, packed into one binary value as little-endian uint32.

    No special tokens are added, and any in the input are encoded as ordinary text. Null yields no ids.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return apply_text_udf(
        spark,
        lambda texts: [_get_encoder(definition.value).encode(texts)],
        "ids binary",
    )["ids"]


def token_count(spark: SparkSession, tokenizer_path: str) -> Column:
    """Count the ids that ``token_ids`` would produce, without returning them."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return apply_text_udf(
        spark,
        lambda texts: [_get_encoder(definition.value).count(texts)],
        "length long",
    )["length"]


class Encoder:
    """A tokenizer with a size-limited cache of encoded fragments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, codes, text_offsets = self._fragments(texts)
        data, offsets = raw_bytes(ids.take(codes))
        buffers = [None, pa.py_buffer(offsets[text_offsets]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)

    def count(self, texts: pa.Array) -> np.ndarray:
        ids, codes, text_offsets = self._fragments(texts)
        token_counts = np.diff(raw_bytes(ids)[1]) // ID_BYTES
        return np.diff(sizes_to_offsets(token_counts[codes])[text_offsets])

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token ids per distinct fragment, each fragment's dictionary code, and each text's fragment offsets."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = (
            _word_ends(data) if self._splits_at_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        dictionary, codes = dictionary_encode_slices(data, offsets)
        fragments = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        return (
            pa.array(self._recall(fragments), pa.large_binary()),
            codes,
            np.searchsorted(offsets, text_offsets),
        )

    def _recall(self, fragments: list[bytes]) -> list[bytes]:
        if self._known_bytes > REMEMBERED_BYTES:
            self._forget_newest()
        ids = list(map(self._known.get, fragments))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for batch_slice in bounded_slices(
            np.array([len(fragments[index]) for index in cache_misses]),
            _CHARACTER_BATCH_SIZE,
        ):
            for index, encoded in zip(
                cache_misses[batch_slice],
                self._tokenize(
                    [fragments[index] for index in cache_misses[batch_slice]]
                ),
            ):
                ids[index] = self._known[fragments[index]] = encoded
                self._known_bytes += (
                    len(fragments[index]) + len(encoded) + _ENTRY_OVERHEAD_BYTES
                )
        return ids

    def _forget_newest(self) -> None:
        """Evict the newest cache entries, which are least likely to be reused because common fragments appear early."""
        while self._known_bytes > REMEMBERED_BYTES * 0.9:
            fragment, encoded = self._known.popitem()
            self._known_bytes -= len(fragment) + len(encoded) + _ENTRY_OVERHEAD_BYTES

    def _tokenize(self, fragments: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, fragments)), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        data = np.fromiter(chain.from_iterable(id_lists), "<u4").tobytes()
        offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64)) * ID_BYTES
        return [data[start:stop] for start, stop in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker process's cached encoder. Threading is off by default because Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _splits_at_words(definition: dict) -> bool:
    """Check that texts reach the byte-level pre-tokenizer regex unmodified and encode deterministically."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _word_ends(data: bytes) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where the byte-level regex ends a match regardless of context.

    These occur between an ASCII letter and an ASCII non-letter, and before a space or line feed that
    follows a non-whitespace character. Non-ASCII whitespace only occurs among characters with the
    lead bytes C2, E1, E2 and E3.
    """
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    following = padded[3:]
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    after_letters = is_letter[2:-1] & ~is_letter[3:] & (following < 0x80)
    after_non_whitespace = (
        ((last > 0x20) & (last < 0x7F))
        | ((second_last >= 0xC3) & (second_last <= 0xDF))
        | (third_last == 0xE0)
        | ((third_last >= 0xE4) & (third_last <= 0xEF))
    )
    return after_letters | (
        after_non_whitespace & ((following == ord(" ")) | (following == ord("\n")))
    )
