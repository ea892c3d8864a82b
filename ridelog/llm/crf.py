"""The forward-backward algorithm for a linear-chain conditional random field (CRF), over concatenated sequences.

``scores`` has one row per label and one column per word, ``start_mask`` marks the first word of each sequence, and
``transitions[a, b]`` is the transition score from label ``a`` to label ``b``.
"""

import numpy as np

_BLOCK_WORDS = 64


class Posterior:
    """Posterior distribution over word labels, given emission and transition scores."""

    def __init__(
        self, scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
    ):
        self._likelihood = np.exp(scores - scores.max(axis=0))
        self._moves = np.exp(transitions - transitions.max())
        self._begins = start_mask
        self._forward = (
            _compute_forward_messages(self._likelihood, start_mask, self._moves.T)
            * self._likelihood
        )
        self._backward = _compute_forward_messages(
            self._likelihood[:, ::-1], np.roll(start_mask, -1)[::-1], self._moves
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self._begins)
        forward = self._forward[:, positions - 1]
        backward = (self._likelihood * self._backward)[:, positions]
        return self._moves * (
            forward / (forward * (self._moves @ backward)).sum(axis=0) @ backward.T
        )


def _compute_forward_messages(
    likelihood: np.ndarray, start_mask: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute the normalized forward message into each word from the preceding words in its sequence.

    Words are split into fixed-size blocks and each pass is vectorized across them, so its step count is independent of
    sequence length. Each block starts from a uniform message and is recomputed whenever its incoming message changes.
    This converges to the exact messages, usually in two passes, since the initial message's influence decays quickly.
    """
    n_labels, n_words = likelihood.shape
    padding = -n_words % _BLOCK_WORDS
    padded = np.pad(likelihood, ((0, 0), (0, padding)), constant_values=1)
    likelihood_by_step = padded.reshape(n_labels, -1, _BLOCK_WORDS).transpose(2, 0, 1)
    resets = (
        np.pad(start_mask, (0, padding), constant_values=True)
        .reshape(-1, _BLOCK_WORDS)
        .T
    )
    messages = np.empty(likelihood_by_step.shape)
    block_inputs = np.full((n_labels, resets.shape[1] + 1), 1 / n_labels)
    stale_blocks = np.arange(resets.shape[1])
    while len(stale_blocks):
        message = block_inputs.take(stale_blocks, axis=1)
        buffer = likelihood_by_step.take(stale_blocks, axis=2)
        for step, reset in enumerate(resets.take(stale_blocks, axis=1)):
            incoming = np.where(reset, 1 / n_labels, message)
            message = transition_matrix @ (incoming * buffer[step])
            message /= message.sum(axis=0)
            buffer[step] = incoming
        messages[:, :, stale_blocks] = buffer
        changed = ~np.isclose(
            message, block_inputs[:, stale_blocks + 1], rtol=1e-12, atol=0
        ).all(axis=0)
        block_inputs[:, stale_blocks + 1] = message
        stale_blocks = stale_blocks[changed & (stale_blocks + 1 < resets.shape[1])] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
