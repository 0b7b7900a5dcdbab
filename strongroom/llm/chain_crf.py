"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

Texts are concatenated into one chain, with a boundary position on each side. Boundaries are forced
to tag 0, which makes adjacent texts independent, so a whole batch is processed in one pass.
"""

import numpy as np

BOUNDARY_SCORE = -np.inf

_POSITIONS_PER_STEP = 16_384
_LEARNING_RATE = 1.5
# Initial AdaGrad accumulator. Keeps rare features from getting updates as large as frequent ones.
_PRIOR_SQUARED_GRADIENT = 10.0


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return pairwise marginals: `[i, j, t]` is the probability of tag `i`, then tag `j` at `t`.

    `scores` are the log-potentials of tag 1, and must begin and end with `BOUNDARY_SCORE`.
    """
    emissions = np.stack([np.ones(len(scores)), np.exp(np.minimum(scores, 50))])
    potentials = np.exp(transitions)[:, :, None] * emissions
    forward = _compute_messages(potentials)
    backward = _compute_messages(potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    potentials *= forward[:, None, :-1]
    potentials *= backward[:, 1:]
    return potentials / potentials.sum(axis=(0, 1))


def marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the marginal probability of tag 1 at each position."""
    return forward_backward(scores, transitions)[:, 1].sum(axis=0)


def fit(
    features: np.ndarray, tags: np.ndarray, boundaries: np.ndarray, min_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions with AdaGrad to maximise the likelihood of `tags`.

    `features` has one column of feature ids per position, where 0 means no feature.
    `boundaries` holds the boundary positions. Every text is used at least once.
    """
    n_features = features.max(initial=0) + 1
    parameters = np.zeros(n_features + 4)
    weights = parameters[:n_features]
    transitions = parameters[n_features:].reshape(2, 2)
    transitions[:, 1] = np.log((tags.sum() + 1) / (len(tags) + 1000))
    squared_gradient_sum = np.full(len(parameters), _PRIOR_SQUARED_GRADIENT)
    boundary_mask = np.zeros(len(tags))
    boundary_mask[boundaries] = BOUNDARY_SCORE

    _, first_indices = np.unique(boundaries // _POSITIONS_PER_STEP, return_index=True)
    offsets = np.union1d(boundaries[first_indices], boundaries[-1:])
    batches = [
        slice(start, end + 1) for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    for step in range(max(min_steps, len(batches)) if batches else 0):
        batch = batches[step % len(batches)]
        active = features[:, batch]
        labels = tags[batch].astype(int)
        expected = forward_backward(
            weights[active].sum(axis=0) + boundary_mask[batch], transitions
        )
        residuals = np.tile(labels - expected[:, 1].sum(axis=0), len(active))
        observed_transitions = np.bincount(2 * labels[:-1] + labels[1:], minlength=4)
        gradient = np.concatenate(
            [
                np.bincount(active.ravel(), residuals, n_features),
                observed_transitions - expected[..., 1:].sum(axis=2).ravel(),
            ]
        )
        gradient[0] = 0
        squared_gradient_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights, transitions


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the scaled message before each 2 x 2 potential matrix, and after the last.

    Multiplying adjacent matrices gives a half-length chain that yields every second message.
    Recursing takes a logarithmic number of array operations instead of a loop over positions.
    """
    length = potentials.shape[2]
    messages = np.ones((2, length + 1))
    if length:
        even = potentials[..., 0::2]
        odd = potentials[..., 1::2]
        products = np.einsum("ijt,jkt->ikt", even[..., : length // 2], odd)
        messages[:, 0::2] = _compute_messages(products / products.sum(axis=(0, 1)))
        odd_messages = np.einsum("it,ijt->jt", messages[:, 0:length:2], even)
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages
