"""A linear-chain conditional random field (Lafferty et al., 2001) over categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.optimizer import Adam

_LANE_STEPS = 64
# Weights are quantized to this step so that sums are exact and ties do not depend on batching.
_SCORE_RESOLUTION = 1 / 64
_IMPOSSIBLE_SCORE = -1000.0


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[f][value, tag]`` per feature ``f`` and ``transitions[tag, next_tag]``.

    Input sequences are concatenated. ``is_separator`` marks their boundaries, always tagged 0.
    """

    weights: list[np.ndarray]
    transitions: np.ndarray

    def emissions(
        self, features: Sequence[np.ndarray], is_separator: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(
            (len(is_separator), len(self.transitions)), self.transitions.dtype
        )
        for feature_weights, values in zip(self.weights, features, strict=True):
            scores += feature_weights.take(values, axis=0)
        scores[np.flatnonzero(is_separator), 1:] = _IMPOSSIBLE_SCORE
        return scores

    def tags(
        self, features: Sequence[np.ndarray], is_separator: np.ndarray
    ) -> np.ndarray:
        return viterbi(self.emissions(features, is_separator), self.transitions)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tag sequence, assuming tag 0 before and after the chain.

    The chain is split into lanes that are decoded in parallel. Each lane is initialized from the
    previous lane's latest final scores, until convergence. The fixed point matches the exact
    recurrence and takes only a few passes because best paths merge quickly (Maleki et al., 2014).
    """
    seq_len, num_tags = emissions.shape
    num_lanes = seq_len // _LANE_STEPS + 1
    boundary_scores = np.where(np.arange(num_tags) == 0, 0, _IMPOSSIBLE_SCORE).astype(
        emissions.dtype
    )
    padded = np.concatenate(
        [emissions, np.tile(boundary_scores, (num_lanes * _LANE_STEPS - seq_len, 1))]
    )
    lane_emissions = (
        padded.reshape(num_lanes, _LANE_STEPS, num_tags).transpose(1, 2, 0).copy()
    )

    best_scores = np.empty((_LANE_STEPS + 1, num_tags, num_lanes), emissions.dtype)
    best_scores[0] = boundary_scores[:, None]
    while True:
        for step, step_emissions in enumerate(lane_emissions):
            best_scores[step + 1] = (
                best_scores[step][:, None] + transitions[:, :, None]
            ).max(0) + step_emissions
        carry_scores = (best_scores[-1] - best_scores[-1].max(0))[:, :-1]
        if np.array_equal(carry_scores, best_scores[0, :, 1:]):
            break
        best_scores[0, :, 1:] = carry_scores

    tags = np.zeros((_LANE_STEPS + 1, num_lanes), np.int64)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        scores = best_scores[:, :, stale_lanes]
        tag = tags[-1, stale_lanes]
        for step in reversed(range(_LANE_STEPS)):
            tag = tags[step, stale_lanes] = (
                scores[step] + transitions.take(tag, axis=1)
            ).argmax(0)
        stale_lanes = np.flatnonzero(tags[-1, :-1] != tags[0, 1:])
        tags[-1, stale_lanes] = tags[0, stale_lanes + 1]
    return tags[1:].T.ravel()[:seq_len]


def train_crf(
    features: Sequence[np.ndarray],
    cardinalities: Sequence[int],
    is_separator: np.ndarray,
    tags: np.ndarray,
    num_steps: int = 60,
    l2_penalty: float = 0.3,
) -> Crf:
    """Train a CRF by maximizing the L2-regularized conditional likelihood of ``tags``.

    Feature ``f`` must be less than ``cardinalities[f]``. The chain must start and end with a separator.
    """
    num_tags = tags.max() + 1
    crf = Crf(
        [np.zeros((cardinality, num_tags)) for cardinality in cardinalities],
        np.zeros((num_tags, num_tags)),
    )
    parameters = [*crf.weights, crf.transitions]
    optimizer = Adam(parameters, rate=0.2)
    one_hot_tags = np.eye(num_tags)[tags]
    transition_idx = np.flatnonzero(~(is_separator[:-1] & is_separator[1:]))
    for _ in range(num_steps):
        marginals, expected_transitions = compute_marginals(
            crf.emissions(features, is_separator), crf.transitions, is_separator
        )
        residuals = (marginals - one_hot_tags).T.copy()
        gradients = [
            np.stack(
                [
                    np.bincount(values, tag_residuals, cardinality)
                    for tag_residuals in residuals
                ],
                axis=1,
            )
            for values, cardinality in zip(features, cardinalities)
        ]
        gradients.append(
            expected_transitions
            - one_hot_tags[transition_idx].T @ one_hot_tags[transition_idx + 1]
        )
        optimizer.step([g + l2_penalty * p for g, p in zip(gradients, parameters)])
    *weights, transitions = (
        (np.rint(p / _SCORE_RESOLUTION) * _SCORE_RESOLUTION).astype(np.float32)
        for p in parameters
    )
    return Crf(weights, transitions)


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position tag marginals and expected transition counts using forward-backward."""
    exp_emissions = np.exp(emissions - emissions[:, :1])
    exp_transitions = np.exp(transitions)
    forward = np.zeros_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    forward[is_separator, 0] = 1
    forward_steps = []
    positions = np.flatnonzero(is_separator[:-1] & ~is_separator[1:]) + 1
    while len(positions):
        unnormalized = (
            forward[positions - 1] @ exp_transitions * exp_emissions[positions]
        )
        scale = unnormalized.sum(1, keepdims=True)
        forward[positions] = unnormalized / scale
        forward_steps.append((positions, scale))
        positions = positions[~is_separator[positions]] + 1
    expected_transitions = np.zeros_like(exp_transitions)
    for positions, scale in reversed(forward_steps):
        backward_message = exp_emissions[positions] * backward[positions] / scale
        expected_transitions += (
            forward[positions - 1].T @ backward_message * exp_transitions
        )
        backward[positions - 1] = np.where(
            is_separator[positions - 1, None], 1, backward_message @ exp_transitions.T
        )
    return forward * backward, expected_transitions
