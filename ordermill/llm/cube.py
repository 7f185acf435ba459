"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on unit count and total size."""

import numpy as np

PROBABILITY_TOLERANCE = 1e-9
# In the landing phase, a count error of one costs as much as a size error of this fraction of the mean unit size.
COUNT_WEIGHT = 0.01


def find_undecided_units(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of inclusion probabilities strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray,
    sizes: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (2 or more) units remain undecided.

    Each triple of units has a direction that preserves its expected count and expected size: the cross product of the
    two constraint rows. The triple moves forwards or backwards along it until one unit is decided, with the sign drawn
    to preserve each unit's expectation. Some units across the size range are held out, so that the landing phase can
    both offset the rounding of a large unit and make fine adjustments.
    """
    probabilities = probabilities.copy()
    undecided = find_undecided_units(probabilities)
    undecided = undecided[np.argsort(-sizes[undecided], kind="stable")]
    if len(undecided) <= max_undecided:
        return probabilities
    held_out = np.geomspace(
        1, len(undecided) - max_undecided + 2, max_undecided - 2
    ).astype(int) + np.arange(max_undecided - 2)
    undecided = np.delete(undecided, held_out)
    while len(undecided) > 2:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        current = probabilities[triples]
        direction = np.cross(sizes[triples].astype(np.float64), np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward_step = _max_step_size(current, direction)
        backward_step = _max_step_size(current, -direction)
        step = np.where(
            rng.random(len(triples)) * (forward_step + backward_step) < backward_step,
            forward_step,
            -backward_step,
        )
        updated = current + step[:, None] * direction
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
        undecided = undecided[find_undecided_units(probabilities[undecided])]
    return probabilities


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each row's probabilities within [0, 1]."""
    slack = np.where(direction > 0, 1 - probabilities, probabilities)
    return np.divide(
        slack, np.abs(direction), out=np.full_like(slack, np.inf), where=direction != 0
    ).min(axis=1)


def landing(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Apply the best-balanced rounding of the few units left undecided by the flight phase, breaking ties randomly."""
    undecided = find_undecided_units(probabilities)
    if not len(undecided):
        return probabilities
    roundings = (
        rng.permutation(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    deltas = roundings - probabilities[undecided]
    size_errors = np.abs(deltas @ sizes[undecided]) / max(sizes[undecided].mean(), 1)
    costs = size_errors + COUNT_WEIGHT * np.abs(deltas.sum(axis=1))
    rounded = probabilities.copy()
    rounded[undecided] = roundings[np.argmin(costs.round(9))]
    return rounded
