"""Encode batches of texts as token ids using the `tokenizers` library."""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gradewell.llm import batches

# The tokenizer's memory overhead is about 100 times the size of the text passed in one call.
_BYTES_PER_CALL = 2**15
_FRAGMENTS_PER_TEXT = 16

# An encoder clears its fragment cache when it exceeds this many entries.
MAX_KNOWN_FRAGMENTS = 300_000

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}


def is_plain_byte_level_bpe(tokenizer_json: str) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens never cross `Encoder` fragment boundaries."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    return (
        config["normalizer"] is None
        and _PLAIN_BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    With `by_fragment`, texts are split at word boundaries and each fragment's token ids are cached. Words repeat
    so often that this saves most of the work. Both modes give the same ids if `is_plain_byte_level_bpe` is true.
    """

    def __init__(self, tokenizer_json: str, by_fragment: bool):
        self._by_fragment = by_fragment
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(
        self, text_arrays: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each array's flattened token ids and per-text offsets (see `batches.lengths_to_offsets`)."""
        if not self._by_fragment:
            yield from map(self._encode_whole, text_arrays)
            return
        fragments, offset_arrays = zip(*map(_split_into_fragments, text_arrays))
        indexes = self._learn(fragments)
        ids = self._ids
        offsets = self._bounds
        lengths = np.diff(self._bounds)
        for index, text_offsets in zip(indexes, offset_arrays):
            yield ids[
                batches.concat_ranges(offsets[index], lengths[index])
            ], batches.lengths_to_offsets(lengths[index])[text_offsets]

    def _learn(self, fragments: Sequence[pa.Array]) -> list[np.ndarray]:
        """Encode and cache new fragments, then return the cache index of every input fragment."""
        if (
            len(self._known) > MAX_KNOWN_FRAGMENTS
            or self._known.nbytes > batches.VOCABULARY_BYTES
        ):
            self._forget()
        distinct, (_, *indexes) = batches.dictionary_encode([self._known, *fragments])
        ids, offsets = self._encode_fragments(distinct[len(self._known) :])
        self._bounds = np.append(self._bounds, offsets[1:] + len(self._ids))
        self._known, self._ids = distinct, np.append(self._ids, ids)
        return indexes

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in batches.slice_by_bytes(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), batches.lengths_to_offsets(lengths)

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments in concatenated groups, then recover per-fragment offsets from token byte lengths.

        A fragment that starts a word can be appended to any other without changing the tokenization.
        """
        data, offsets = batches.to_utf8_buffers(fragments)
        joins_previous = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joins_previous[::_FRAGMENTS_PER_TEXT] = False
        ids, _ = self._encode_whole(
            batches.from_utf8_buffers(data, offsets[np.append(~joins_previous, True)])
        )
        return ids, np.searchsorted(
            batches.lengths_to_offsets(self._token_bytes[ids]), offsets
        )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a space that starts a word, and between an ASCII letter and a following ASCII non-letter."""
    data, offsets = batches.to_utf8_buffers(texts)
    is_letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    is_boundary = np.append(_word_start_mask(data), True)
    # A trailing space must not count as the start of the next text's first word.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return batches.from_utf8_buffers(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    next_bytes = np.append(data, np.uint8(0))[1:]
    is_word_start = (data == 0x20) & (next_bytes > 0x20)
    for byte in _WHITESPACE_LEAD_BYTES:
        is_word_start &= next_bytes != byte
    return is_word_start
