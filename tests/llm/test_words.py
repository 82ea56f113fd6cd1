"""Tests for word splitting and hashing on flat arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewell.llm import batches
from gradewell.llm.words import rolling_hashes, split_on_whitespace, split_normalised
from tests.llm.corpora import words

TEXTS = st.lists(st.text(" \t\n\x0c\x00aaaaabbé😀 ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_reference_and_hashes_match_iff_words_are_equal(texts):
    actual = split_on_whitespace(pa.array(["sliced away", *texts])[1:])
    expected = [word.encode() for text in texts for word in words(text)]
    assert (
        list(actual.joined(np.arange(len(expected)), np.arange(len(expected)) + 1))
        == expected
    )
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes())))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(letters, width):
    hashes = rolling_hashes(
        split_on_whitespace(pa.array([" ".join(letters)])).hashes(), width
    )
    windows = [tuple(letters[i : i + width]) for i in range(len(letters) - width + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalised_words_ignore_case_and_punctuation():
    actual = split_normalised(pa.array(["Don’t—STOP, École 42!", ""]))
    assert actual.data.tobytes().decode() == "don t stop école 42 "


def test_slice_by_bytes_covers_each_text_once_without_splitting():
    texts = pa.array(["abc", "", "abcdefghij", "a", "b"])
    assert [
        texts[batch_slice].to_pylist()
        for batch_slice in batches.slice_by_bytes(texts, 4)
    ] == [["abc", "", "abcdefghij"], ["a", "b"]]
