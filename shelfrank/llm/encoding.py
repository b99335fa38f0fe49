"""Encode full texts as token ids using a tokenizer file in the ``tokenizers`` library format."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.arrays import lengths_to_offsets, concat_ranges, argsort_hashes
from shelfrank.llm.words import (
    from_utf8_bytes,
    iter_chunks,
    hash_strings,
    bytes_isin,
    is_space,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of whitespace characters other than standard ASCII whitespace.
_WHITESPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 128
_MAX_CACHED_IDS = 1 << 21


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes, regardless of corpus size). The default is in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class EncodedBatch(NamedTuple):
    """Concatenated token ids and per-text token counts for the ``rows`` slice of a batch."""

    rows: slice
    ids: np.ndarray
    lengths: np.ndarray


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE never merges across the start of a word, so texts are split there and each fragment's ids are
    kept in a bounded cache, which is several times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_fragment = _is_plain_byte_level(config)
        if self._by_fragment:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._unsafe_leads = _WHITESPACE_LEAD_BYTES + bytes(
                content[0] for content in added_tokens.values()
            )
            self._marks = string.punctuation.encode().translate(
                None, b"".join(added_tokens.values())
            )
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            self._forget()

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Encode a batch of texts in chunks of bounded size. Null texts produce no tokens."""
        for rows, chunk in iter_chunks(texts):
            if not self._by_fragment:
                yield EncodedBatch(rows, *self._encode_each(chunk.to_pylist()))
                continue
            fragments, text_offsets = self._cut(chunk)
            dict_encoded = fragments.dictionary_encode()
            starts, lengths = self._recall(dict_encoded.dictionary).take(
                np.asarray(dict_encoded.indices), axis=1
            )
            yield EncodedBatch(
                rows,
                self._ids[concat_ranges(starts, lengths)],
                np.diff(lengths_to_offsets(lengths)[text_offsets]),
            )

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call to avoid competing with other tasks for cores.
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(
            map(len, ids), np.int64
        )

    def _forget(self) -> None:
        """Clear the cache: the sorted fragment hashes, their (start, length) spans and the token ids."""
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros((2, 0), np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _recall(self, fragments: pa.Array) -> np.ndarray:
        """Return each distinct fragment's (start, length) span in the cached ids, encoding and caching any misses."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        hashes = hash_strings(fragments)
        order = argsort_hashes(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_miss = (
            self._hashes.take(slots, mode="clip") != hashes[order]
            if len(self._hashes)
            else slots == 0
        )
        ids, starts, lengths = self._encode_fragments(fragments.take(order[is_miss]))
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[order[is_miss]])
        self._places = np.insert(
            self._places, slots[is_miss], [starts + len(self._ids), lengths], axis=1
        )
        self._ids = np.append(self._ids, ids)
        spans = np.empty((2, len(order)), np.int32)
        spans[:, order] = self._places[:, slots + lengths_to_offsets(is_miss)[:-1]]
        return spans

    def _opens_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking the last whitespace byte before each word."""
        is_whitespace = is_space(data)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (
            is_whitespace[:-1]
            & ~(is_whitespace | bytes_isin(data, self._unsafe_leads))[1:]
        )
        return is_word_start

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before words and between a letter and punctuation. Also return each text's first fragment index."""
        data, offsets = to_utf8_bytes(texts)
        is_boundary = self._opens_word(data)
        is_boundary[1:-1] |= bytes_isin(
            data[:-1], string.ascii_letters.encode()
        ) & bytes_isin(data[1:], self._marks)
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return from_utf8_bytes(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def _encode_fragments(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each fragment's start offset and token count.

        Call overhead exceeds the cost of encoding a word, so fragments that start a word are concatenated, which does
        not change their tokens. Tokens match the text byte for byte, so their lengths give the fragment boundaries.
        """
        data, offsets = to_utf8_bytes(fragments)
        is_word = self._opens_word(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        order = np.argsort(~is_word, kind="stable")
        num_words = is_word.sum()
        data, offsets = to_utf8_bytes(fragments.take(order))
        call_offsets = np.append(
            offsets[:num_words:_WORDS_PER_CALL], offsets[num_words:]
        )
        ids, _ = self._encode_each(
            [
                data[start:end].tobytes().decode()
                for start, end in pairwise(call_offsets.tolist())
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        starts, lengths = np.empty((2, len(order)), np.int64)
        starts[order], lengths[order] = token_offsets[:-1], np.diff(token_offsets)
        return ids, starts, lengths


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer splits on the standard byte-level pattern and never adds, drops or changes a byte."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
