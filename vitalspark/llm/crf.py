"""A linear-chain conditional random field (Lafferty et al., 2001) with named features and binary labels."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from vitalspark.llm.arrays import lengths_to_offsets, lengths_to_row_indices

# An input sequence, holding the names of the active features at each step.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. ``weights`` holds the feature weights for label 1; ``transitions[a][b]`` scores ``a`` to ``b``."""

    weights: dict[str, float]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, sequence: Chain) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Unknown features are ignored."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        get_weight = self.weights.get
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features in sequence:
            paths_to_0 = (score_0 + trans_00, score_1 + trans_10)
            paths_to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append(
                (int(paths_to_0[1] > paths_to_0[0]), int(paths_to_1[1] > paths_to_1[0]))
            )
            score_0 = max(paths_to_0)
            score_1 = max(paths_to_1) + sum(
                [get_weight(name, 0.0) for name in features]
            )
        label, labels = int(score_1 > score_0), []
        for best_prev in reversed(backpointers):
            labels.append(label)
            label = best_prev[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    epochs: int = 120,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with full-batch Adagrad.

    Every sequence has an implicit start state with label 0. Features that occur only once are dropped.
    """
    steps = [features for sequence in sequences for features in sequence]
    if not steps:
        raise ValueError("There is nothing to learn from")
    counts = Counter(name for features in steps for name in features)
    vocab = {
        name: index
        for index, name in enumerate(
            sorted(name for name in counts if counts[name] > 1)
        )
    }
    encoded_steps = [
        [vocab[name] for name in features if name in vocab] for features in steps
    ]
    step_indices = lengths_to_row_indices(
        np.array([len(step) for step in encoded_steps])
    )
    feature_ids = np.array(
        [feature_id for step in encoded_steps for feature_id in step], np.int64
    )
    offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences if len(sequence)])
    )
    true_labels = np.concatenate(
        [np.array(sequence_labels, np.int64) for sequence_labels in labels]
    )
    prev_labels = np.roll(true_labels, 1)
    prev_labels[offsets[:-1]] = 0
    transition_counts = np.bincount(2 * prev_labels + true_labels, minlength=4)

    params = np.zeros(len(vocab) + 4)
    squared_grad_sum = np.full(len(vocab) + 4, 1e-9)
    for _ in range(epochs):
        emissions = np.bincount(step_indices, params[feature_ids], len(steps))
        marginals = compute_pair_marginals(
            emissions, params[-4:].reshape(2, 2), offsets
        )
        residuals = true_labels - marginals[:, :, 1].sum(axis=1)
        feature_grad = np.bincount(feature_ids, residuals[step_indices], len(vocab))
        grad = (
            np.concatenate(
                (feature_grad, transition_counts - marginals.sum(axis=0).ravel())
            )
            - l2_penalty * params
        )
        squared_grad_sum += grad**2
        params += 0.5 * grad / np.sqrt(squared_grad_sum)
    *weights, trans_00, trans_01, trans_10, trans_11 = params.tolist()
    return LinearChainCRF(
        dict(zip(vocab, weights, strict=True)),
        ((trans_00, trans_01), (trans_10, trans_11)),
    )


def compute_pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each (previous, current) label pair per step using forward-backward.

    ``emissions`` holds the label 1 scores of all sequences, concatenated. The recursion is vectorized across sequences.
    """
    log_potentials = transitions + emissions[:, None, None] * [0, 1]
    starts, lengths = offsets[:-1], np.diff(offsets)
    log_alpha = np.zeros((len(emissions), 2))
    log_beta = np.zeros((len(emissions), 2))
    log_alpha[starts, 1] = -np.inf
    for step in range(1, lengths.max()):
        active = lengths > step
        fwd_idx = starts[active] + step
        bwd_idx = offsets[1:][active] - step
        log_alpha[fwd_idx] = np.logaddexp.reduce(
            log_alpha[fwd_idx - 1, :, None] + log_potentials[fwd_idx - 1], axis=1
        )
        log_beta[bwd_idx - 1] = np.logaddexp.reduce(
            log_potentials[bwd_idx] + log_beta[bwd_idx, None, :], axis=2
        )
    log_scores = log_alpha[:, :, None] + log_potentials + log_beta[:, None, :]
    unnormalized = np.exp(log_scores - log_scores.max(axis=(1, 2), keepdims=True))
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)
