"""The lattice of all segmentations of a batch of byte strings under a SentencePiece model."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import Ragged, changes, concat_ranges

# Each fallback byte of an unknown character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10
# Scores are quantized to this step so that sums are exact and ties don't depend on summation order.
SCORE_STEP = 2.0**-20


class Vocabulary:
    """The pieces of a byte-fallback model and their trie, with U+2581 replaced by plain spaces."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        bytes_by_id = {piece_id: text.encode() for piece_id, text in pieces.items()}
        self._build_trie(bytes_by_id)
        self.is_character = np.array(
            [len(pieces.get(piece_id, "")) == 1 for piece_id in ids]
        )
        self.scores = np.zeros(len(ids))
        self.scores[list(pieces)] = log_probabilities(
            np.array([*map(model.get_score, pieces)])
        )
        self.scores[self.byte_ids] = self.scores.min() - FALLBACK_PENALTY
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = Ragged.of_bytes(
            pa.array([bytes_by_id.get(piece_id, b"") for piece_id in ids])
        )
        self.lengths = self.spellings.lengths

    def _build_trie(self, bytes_by_id: dict[int, bytes]) -> None:
        """Build the trie and mark byte pairs found within a piece or character as ``joinable``."""
        children, terminals = {}, {}
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece_id, piece_bytes in bytes_by_id.items():
            node = 0
            for byte in piece_bytes:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminals[node] = piece_id
            for pair in pairwise(piece_bytes):
                joinable[pair] = True
        self.joinable = joinable.ravel()
        self.piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(children) + 1)]
        )
        self._children = pd.Index(list(children))

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or 0 if no piece has that prefix."""
        return self._children.get_indexer(nodes << 8 | next_bytes) + 1


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert a model's piece ``scores`` to the log probabilities used as lattice edge weights.

    Unigram models already store log probabilities. BPE models store negated merge ranks, whose sum
    would favour several early merges over the word they form. Ranks follow frequency, so they are
    converted to probabilities using Zipf's law.
    """
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.unique(-scores, return_inverse=True)[1])
        scores = np.log(zipf_weights / zipf_weights.sum())
    return (scores / SCORE_STEP).round() * SCORE_STEP


class Lattice:
    """A lattice with a node before each byte and at the end of each string; pieces are the edges.

    Construction runs the forward Viterbi pass, vectorized across all strings. For each string,
    ``best_paths`` holds the best segmentation, ``best_scores`` its score, and ``regrets`` the score
    gap to the second best.
    """

    def __init__(self, vocabulary: Vocabulary, strings: Ragged):
        self._vocabulary = vocabulary
        self._firsts = strings.offsets[:-1] + np.arange(strings.size)
        self._lasts = self._firsts + strings.lengths
        starts, pieces = self._edges(strings)
        string_ids = strings.owners()[starts]
        ends = starts + string_ids + vocabulary.lengths[pieces]
        end_order = np.argsort(ends, kind="stable")
        self._edge_ends = ends[end_order]
        self._edge_pieces = pieces[end_order]

        num_nodes = len(strings.values) + strings.size
        self._forward, second_best = np.full((2, num_nodes), -np.inf)
        self._forward[self._firsts] = 0
        best_incoming = np.zeros(num_nodes, np.int32)
        depths = starts - strings.offsets[string_ids]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        depth_order = np.argsort(depths, kind="stable")
        # Edges that start at the same depth all have distinct end nodes.
        for edges in np.split(
            depth_order, np.flatnonzero(changes(depths[depth_order]))[1:]
        ):
            piece, end = pieces[edges], ends[edges]
            score = (
                self._forward[end - vocabulary.lengths[piece]]
                + vocabulary.scores[piece]
            )
            current_best = self._forward[end]
            second_best[end] = np.maximum(
                second_best[end], np.minimum(score, current_best)
            )
            improved = np.flatnonzero(score > current_best)
            self._forward[end[improved]], best_incoming[end[improved]] = (
                score[improved],
                piece[improved],
            )

        on_path = np.zeros(num_nodes, bool)
        nodes = self._lasts
        start_nodes = self._firsts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - vocabulary.lengths[best_incoming[nodes]]
            nodes, start_nodes = (
                nodes[nodes > start_nodes],
                start_nodes[nodes > start_nodes],
            )
        path = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(path, self._firsts), len(path))
        self.best_paths = Ragged(best_incoming[path], offsets)
        self.best_scores = self._forward[self._lasts]
        self.regrets = np.minimum.reduceat(
            self._forward[path] - second_best[path], offsets[:-1]
        )

    def _edges(self, strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and ids of all piece matches and unknown characters' fallback bytes."""
        vocabulary = self._vocabulary
        data = strings.values
        positions = np.arange(len(data))
        remaining_bytes = np.repeat(strings.offsets[1:], strings.lengths) - positions
        node = np.zeros_like(positions)
        starts = []
        pieces = []
        for length in range(1, vocabulary.lengths.max() + 1):
            node = vocabulary.children(node, data[positions + length - 1])
            piece = vocabulary.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            starts.append(positions[matched])
            pieces.append(piece[matched])
            active = np.flatnonzero((node > 0) & (remaining_bytes[positions] > length))
            positions, node = positions[active], node[active]
        starts = np.concatenate(starts)
        pieces = np.concatenate(pieces)
        is_unknown = np.ones(len(data), bool)
        is_single_char = vocabulary.is_character[pieces]
        is_unknown[
            concat_ranges(
                starts[is_single_char], vocabulary.lengths[pieces[is_single_char]]
            )
        ] = False
        positions = np.flatnonzero(is_unknown)
        return np.append(starts, positions), np.append(
            pieces, vocabulary.byte_ids[data[positions]]
        )

    def segmentations(
        self, string_ids: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield segmentations of a string sequence, best first, as (score gap, pieces per string).

        Runs a backward A* search. A node's forward score is an exact heuristic for the rest of the
        path, so hypotheses are ranked by their accumulated score gap to the best path.
        """
        lengths = self._vocabulary.lengths
        scores = self._vocabulary.scores
        forward = self._forward
        lifo_counter = count(0, -1)
        heap = [
            (
                0.0,
                next(lifo_counter),
                len(string_ids) - 1,
                self._lasts[string_ids[-1]],
                None,
            )
        ]
        while heap:
            score_gap, _, position, node, tail = heapq.heappop(heap)
            if node == self._firsts[string_ids[position]]:
                if position == 0:
                    paths = [[] for _ in string_ids]
                    while tail:
                        path_index, piece, tail = tail
                        paths[path_index].append(piece)
                    yield float(score_gap), paths
                    continue
                position -= 1
                node = self._lasts[string_ids[position]]
            low, high = self._edge_ends.searchsorted((node, node + 1))
            for piece in self._edge_pieces[low:high].tolist():
                prev_node = node - lengths[piece]
                edge_gap = forward[node] - (forward[prev_node] + scores[piece])
                entry = (
                    score_gap + edge_gap,
                    next(lifo_counter),
                    position,
                    prev_node,
                    (position, piece, tail),
                )
                heapq.heappush(heap, entry)
