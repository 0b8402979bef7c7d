"""Vectorized tokenization of a batch of texts into words and punctuation."""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import Ragged, factorize_strings

_IS_WORD = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.array([32 < byte < 127 for byte in range(256)]) & ~_IS_WORD


class Tokens(NamedTuple):
    """The tokens of a batch of texts as one flat array, with padding before and after each text.

    Each entry of ``slots`` is an index into the vocabulary ``spellings``, or -1 for padding.
    Features are computed once per vocabulary entry, and a window no wider than the padding
    (``gap``) never spans two texts. Text ``i`` occupies ``slots[offsets[i]:offsets[i + 1]]``,
    including its leading padding. ``starts`` holds byte offsets into the concatenated texts.
    """

    spellings: Ragged
    slots: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray


def tokenize(texts: Ragged, gap: int, punctuation: bool) -> Tokens:
    """Split texts into alphanumeric tokens and, optionally, single ASCII punctuation marks."""
    data = texts.values
    in_word = _IS_WORD.take(data)
    # Latin-1 symbols and typographic quotes, dashes and spaces are also word delimiters.
    latin1 = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word.put(
        np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2]),
        False,
        mode="clip",
    )

    in_token = in_word | _IS_PUNCTUATION.take(data) if punctuation else in_word
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    is_token_start = in_token & ~is_continuation[:-1]
    token_starts = np.flatnonzero(is_token_start)
    vocabulary, token_ids = factorize_strings(
        Ragged(
            data[in_token], np.flatnonzero(np.append(is_token_start[in_token], True))
        )
    )

    token_offsets = np.searchsorted(token_starts, texts.offsets)
    pad_offsets = gap * np.arange(texts.size + 1)
    slot_indices = np.arange(len(token_ids)) + np.repeat(
        pad_offsets[1:], np.diff(token_offsets)
    )
    slots = np.full(len(token_ids) + pad_offsets[-1] + gap, -1, np.int32)
    starts = np.zeros(len(slots), np.int32)
    slots[slot_indices], starts[slot_indices] = token_ids, token_starts
    return Tokens(vocabulary, slots, token_offsets + pad_offsets, starts)
