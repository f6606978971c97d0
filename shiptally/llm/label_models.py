"""Weak supervision label models that convert noisy rule votes to probabilities, fitted with EM.

Both models are fitted on distinct vote patterns and their counts, which Spark aggregates over the
whole corpus. The number of patterns is bounded by the number of voters, not by the corpus size.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 100


@dataclass(frozen=True)
class Reliabilities:
    """Model of labelers that vote 1, -1 or 0 (abstain), each with its own `reliability`."""

    balance: float
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, class_prior: float
    ) -> "Reliabilities":
        """Estimate each labeler's accuracy. `class_prior` is the prior probability of a positive.

        Only items with multiple votes are used, since a single vote says nothing about accuracy.
        Each labeler has a prior of 8 correct votes out of 10. A labeler that performs worse than
        chance is ignored rather than having its votes inverted.
        """
        weights = counts * (np.count_nonzero(votes, axis=1) > 1)
        model = cls(class_prior, np.full(votes.shape[1], 0.8))
        for _ in range(ITERATIONS):
            p_positive = model.posterior(votes)
            correct = (weights * p_positive) @ (votes > 0) + (
                weights * (1 - p_positive)
            ) @ (votes < 0)
            reliability = (correct + 8) / (weights @ (votes != 0) + 10)
            model = cls(class_prior, reliability)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(_logit(self.balance) + votes @ _logit(self.reliability).clip(0))


@dataclass(frozen=True)
class CorrelatedVoters:
    """Model of binary voters, each conditioned on the label and at most one other voter.

    `firing[label, state, voter]` is the probability that a voter fires given the label and its
    parent's state. `parents` forms a forest (-1 for roots), so correlated votes count only once.
    """

    balance: float
    parents: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "CorrelatedVoters":
        """Fit with semi-supervised EM. `labels` is 0 or 1 for labeled rows and NaN otherwise.

        Labeled rows define the positive class, so the total weight of unlabeled rows is capped at
        the labeled weight or 1,000, whichever is larger. EM first assumes independent voters, then
        learns the forest from the correlations the label does not explain and runs again.
        """
        is_labeled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labeled.any():
            weights[~is_labeled] *= min(
                1,
                max(1000, counts[is_labeled].sum()) / max(1, counts[~is_labeled].sum()),
            )
        p_positive = np.where(
            is_labeled, labels, np.where(votes.any(axis=1), 0.8, 0.02)
        )
        parents = np.full(votes.shape[1], -1)
        for step in range(2 * ITERATIONS):
            label_weights = np.stack([weights * (1 - p_positive), weights * p_positive])
            if step == ITERATIONS:
                parents = _fit_dependency_forest(votes, label_weights)
            model = cls._most_likely(votes, label_weights, parents)
            p_positive = np.where(is_labeled, labels, model.posterior(votes))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        p_fire = self.firing[
            :, _parent_states(votes, self.parents), np.arange(votes.shape[1])
        ]
        loglik_neg, loglik_pos = np.log(np.where(votes, p_fire, 1 - p_fire)).sum(axis=2)
        return sigmoid(_logit(self.balance) + loglik_pos - loglik_neg)

    @classmethod
    def _most_likely(cls, votes, label_weights, parents) -> "CorrelatedVoters":
        totals = label_weights.sum(axis=1, keepdims=True)
        fired = label_weights @ votes
        # Smooth with a prior that a voter fires on some positives and few negatives.
        base_rates = (fired + [[0.01], [0.2]]) / (totals + 1)
        states = _parent_states(votes, parents)
        firing = [
            (label_weights @ (votes * (states == state)) + base_rates)
            / (label_weights @ (states == state) + 1)
            for state in (0, 1)
        ]
        accuracy = (fired[1] + totals[0] - fired[0] + 0.5) / (totals.sum() + 1)
        class_prior = float((totals[1, 0] + 0.1) / (totals.sum() + 1))
        return cls(
            class_prior,
            parents,
            np.clip(np.stack(firing, axis=1), 1e-9, 1 - 1e-9),
            accuracy,
        )


def sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))


def _logit(p):
    return np.log(p) - np.log1p(-p)


def _parent_states(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents]).astype(int)


def _fit_dependency_forest(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Find the maximum spanning forest by mutual information given the label (Chow and Liu, 1968).

    An edge is added only if its log-likelihood gain exceeds the BIC penalty for its two parameters.
    """
    states = np.stack([1 - votes, votes], axis=2)
    joint = np.einsum("yn,nia,njb->ijyab", label_weights, states, states) + 1e-9
    expected = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    expected /= joint.sum((3, 4), keepdims=True)
    gain = (joint * np.log(joint / expected)).sum((2, 3, 4)) - np.log(
        label_weights.sum() + 2
    )
    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents
