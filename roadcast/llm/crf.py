"""Batched forward-backward inference for a linear-chain conditional random field.

Chains are concatenated in arrays of shape (labels, positions), and `starts` marks where each begins.
"""

import numpy as np

LANE_LENGTH = 256
TOLERANCE = 1e-5


def _compute_incoming_messages(
    emissions: np.ndarray, starts: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the normalised message to each position from the preceding positions in its chain.

    Positions are split into fixed-length lanes processed in parallel, so one long chain costs no
    more than many short ones. Each sweep passes a lane's last message to the next lane, until the
    messages converge. The influence of earlier positions decays quickly, so this takes little more
    than one sweep.
    """
    n_labels, n_positions = emissions.shape
    padding = -n_positions % LANE_LENGTH
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = emissions.reshape(n_labels, -1, LANE_LENGTH).transpose(2, 0, 1).copy()
    is_start = (
        np.pad(starts, (0, padding), constant_values=True)
        .reshape(-1, LANE_LENGTH)
        .T.copy()
    )
    messages = np.empty_like(emissions)
    message = np.ones_like(emissions[0])
    for step in range(LANE_LENGTH * message.shape[1]):
        sweep, pos = divmod(step, LANE_LENGTH)
        message = np.where(
            is_start[pos], 1, message if pos else np.roll(message, 1, axis=1)
        )
        message /= message.sum(axis=0)
        if sweep and (np.abs(message - messages[pos]) <= TOLERANCE * message).all():
            break
        messages[pos] = message
        message = transition_potentials.T @ (message * emissions[pos])
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]


def forward_backward(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal label probabilities and the expected transition counts.

    `scores` and `transitions[from, to]` are log potentials.
    """
    if not scores.size:
        return scores, np.zeros_like(transitions)
    emissions = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions - transitions.max())
    forward = _compute_incoming_messages(emissions, starts, transition_potentials)
    backward = _compute_incoming_messages(
        emissions[:, ::-1], np.roll(starts, -1)[::-1], transition_potentials.T
    )[:, ::-1]
    prefix_weights = forward * emissions
    suffix_weights = backward * emissions
    marginals = prefix_weights * backward

    src_weights = prefix_weights[:, :-1]
    dst_weights = suffix_weights[:, 1:]
    pair_totals = (transition_potentials.T @ src_weights * dst_weights).sum(axis=0)
    expected_counts = transition_potentials * (
        (src_weights * (~starts[1:] / pair_totals)) @ dst_weights.T
    )
    return marginals / marginals.sum(axis=0), expected_counts
