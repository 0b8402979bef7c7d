"""BIO (begin, inside, outside) sequence tagger for secret detection.

Each token's features are its shape, the shapes of adjacent tokens, the surrounding words, and the
inferred file type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import Ragged, changes, hash_strings
from tillbook.llm.crf import Crf, train_crf
from tillbook.llm.secret_examples import Example
from tillbook.llm.tokens import Tokens, tokenize

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)

_PADDING = max(map(abs, SHAPE_OFFSETS + WORD_OFFSETS))
_MIN_WORD_COUNT = 8
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_NOT_HEX = 16
_CHAR_CLASSES = np.array(
    [
        _LOWER * byte.islower()
        + _UPPER * byte.isupper()
        + _DIGIT * byte.isdigit()
        + _FOREIGN * (not byte.isascii())
        + _NOT_HEX * (byte.lower() not in b"0123456789abcdef")
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LENGTH_BINS = (2, 4, 7, 13, 20, 32)
_TRANSITION_BINS = (1, 3, 6, 10)
_NUM_SHAPES = 2 * 32 * (len(_LENGTH_BINS) + 1) * (len(_TRANSITION_BINS) + 1)
# Bin edges for the punctuation and digit token ratios, which distinguish prose from code and data.
_FILE_RATIO_BINS = (0.05, 0.25)
_NUM_FILE_CLASSES = (len(_FILE_RATIO_BINS) + 1) ** 2


@dataclass(frozen=True)
class SecretTagger:
    """CRF tagger. ``vocabulary`` holds a zero sentinel, then the sorted hashes of known words."""

    vocabulary: np.ndarray
    crf: Crf

    def spans(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the secrets in ``texts``."""
        tokens = tokenize(texts, _PADDING, punctuation=True)
        tags = self.crf.tags(
            _extract_features(tokens, self.vocabulary), tokens.slots < 0
        )
        is_secret = tags != OUTSIDE
        has_next = np.append(is_secret[:-1] & (tags[1:] == INSIDE), False)
        is_start = is_secret & ~np.roll(has_next, 1)
        is_end = is_secret & ~has_next
        ends = tokens.starts[is_end] + tokens.spellings.lengths[tokens.slots[is_end]]
        return tokens.starts[is_start], ends


def train_secret_tagger(examples: Sequence[Example]) -> SecretTagger:
    """Train the tagger on (prefix, secret, suffix) examples."""
    texts = Ragged.of_bytes(pa.array(["".join(example) for example in examples]))
    tokens = tokenize(texts, _PADDING, punctuation=True)
    is_padding = tokens.slots < 0
    hashes, counts = np.unique(
        _word_hashes(tokens)[tokens.slots[~is_padding]], return_counts=True
    )
    vocabulary = np.insert(hashes[counts >= _MIN_WORD_COUNT], 0, 0)

    byte_tags = np.full(len(texts.values), OUTSIDE)
    for offset, (prefix, secret, _) in zip(texts.offsets, examples):
        if secret:
            start = offset + len(prefix.encode())
            byte_tags[start : start + len(secret.encode())] = INSIDE
            byte_tags[start] = BEGIN
    tags = np.where(is_padding, OUTSIDE, byte_tags[tokens.starts])
    cardinalities = [_NUM_SHAPES] * (len(SHAPE_OFFSETS) + 2) + [len(vocabulary)] * len(
        WORD_OFFSETS
    )
    crf = train_crf(
        _extract_features(tokens, vocabulary),
        [*cardinalities, _NUM_FILE_CLASSES],
        is_padding,
        tags,
    )
    return SecretTagger(vocabulary, crf)


def _word_hashes(tokens: Tokens) -> np.ndarray:
    return hash_strings(
        tokens.spellings._replace(values=_LOWER_CASE.take(tokens.spellings.values))
    )


def _extract_features(tokens: Tokens, vocabulary: np.ndarray) -> list[np.ndarray]:
    terms = tokens.spellings
    token_ids = tokens.slots.astype(np.intp)

    def map_to_tokens(term_values: np.ndarray) -> np.ndarray:
        return np.append(term_values, 0).astype(np.intp).take(token_ids)

    byte_classes = _CHAR_CLASSES.take(terms.values)
    char_classes = np.bitwise_or.reduceat(byte_classes, terms.offsets[:-1])
    is_transition = changes(byte_classes & (_UPPER | _DIGIT))
    is_transition[terms.offsets[:-1]] = False
    transition_bins = np.digitize(terms.sums(is_transition), _TRANSITION_BINS)
    shape_bins = (
        np.digitize(terms.lengths, _LENGTH_BINS) * (len(_TRANSITION_BINS) + 1)
        + transition_bins
    )
    char_classes, shape_bins = map_to_tokens(char_classes), map_to_tokens(shape_bins)
    ends = np.where(token_ids < 0, -1, tokens.starts + map_to_tokens(terms.lengths))
    shapes = (shape_bins * 32 + char_classes) * 2 + (tokens.starts == np.roll(ends, 1))

    hashes = _word_hashes(tokens)
    vocab_idx = np.searchsorted(vocabulary, hashes, "right") - 1
    word_ids = map_to_tokens(np.where(vocabulary[vocab_idx] == hashes, vocab_idx, 0))

    files = Ragged(token_ids, np.append(tokens.offsets[:-1], len(token_ids)))
    token_counts = np.maximum(files.sums(token_ids >= 0), 1)
    punctuation_bins, digit_bins = (
        np.digitize(files.sums(mask) / token_counts, _FILE_RATIO_BINS)
        for mask in (char_classes == _NOT_HEX, char_classes & _DIGIT > 0)
    )
    return [
        *(np.roll(shapes, -offset) for offset in SHAPE_OFFSETS),
        char_classes,
        shape_bins,
        *(np.roll(word_ids, -offset) for offset in WORD_OFFSETS),
        np.repeat(
            punctuation_bins * (len(_FILE_RATIO_BINS) + 1) + digit_bins, files.lengths
        ),
    ]
