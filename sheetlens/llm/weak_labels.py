"""Combines votes of imperfect labelers without labelled rows.

Each labeler votes for (1), against (-1) or abstains (0).  How often its votes are right is
estimated by expectation-maximisation over the counts of vote patterns.  There are at most
3 ** labelers patterns, whatever the number of items, so the estimation sees every item
through a small table.
"""

from __future__ import annotations

import numpy as np

#: A labeler that votes is right more often than not, and never always.
ACCURACY = (0.6, 0.99)


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that an item with each vote pattern is good.

    votes: patterns by labelers; counts: items by pattern.  Whether a labeler abstains says
    nothing.  Accuracies start at 0.8, held there by the weight of ten votes, and stay within
    ACCURACY.  Votes alone decide, not how common good items are, so where all abstain the
    probability is 0.5.
    """
    counts = counts.astype(float)
    accuracy, good = np.full(votes.shape[1], 0.8), np.zeros(len(votes))
    cast = counts @ (votes != 0)
    for _ in range(rounds):
        new = 1 / (1 + np.exp(-(votes @ np.log(accuracy / (1 - accuracy)))))
        right = counts @ np.where(votes > 0, new[:, None], np.where(votes < 0, 1 - new[:, None], 0))
        accuracy = np.clip((right + 8) / (cast + 10), *ACCURACY)
        if len(new) == 0 or np.abs(new - good).max() < 1e-7:
            return new
        good = new
    return good
