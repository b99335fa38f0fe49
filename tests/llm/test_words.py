"""Tests for tokenization and array helpers against Python and NumPy equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.arrays import argsort_hashes
from shelfrank.llm.words import Words, iter_chunks
from tests.llm.corpora import to_string_array


@settings(deadline=None)
@given(st.lists(st.text("ab é🙂\n\t\x1c ", max_size=12), min_size=1, max_size=6))
def test_tokens_and_offsets_match_python_split(texts):
    words = Words.of(to_string_array(["skipped", *texts])[1:])
    tokens = words.distinct.take(words.codes).to_pylist()
    text_indices = words.owners()
    assert tokens == [word.decode() for text in texts for word in text.encode().split()]
    starts, ends = words.code_points(
        words.bounds[text_indices], np.stack([words.starts, words.ends])
    )
    assert [
        texts[i][start:end] for i, start, end in zip(text_indices, starts, ends)
    ] == tokens
    assert list(words.byte_offsets(text_indices, ends)) == list(words.ends)


def test_iter_chunks_splits_by_size_and_yields_each_text_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ij"])
    chunks = [chunk.to_pylist() for _, chunk in iter_chunks(texts, max_bytes=5)]
    assert chunks == [["abc", ""], ["x" * 50], ["", "de", "fgh"], ["ij"]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    assert list(argsort_hashes(hashes)) == list(np.argsort(hashes, kind="stable"))
