"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy sum-product message passing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wryscope.llm.learning import minimize_rprop

UNKNOWN = -1

_IMPOSSIBLE_LOG_POTENTIAL = -1e4
_CONVERGENCE_TOLERANCE = 1e-2


class Graph(NamedTuple):
    """Feature indices and observed labels per token, with chain and skip edges as pairs of token indices."""

    features: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skips: np.ndarray

    @staticmethod
    def union(graphs: Sequence[Graph]) -> Graph:
        """Return the disjoint union of document graphs, so that NumPy can process them as one batch."""
        offsets = np.cumsum([0, *(len(graph.known) for graph in graphs[:-1])])
        reindexed = [
            graph._replace(chain=graph.chain + offset, skips=graph.skips + offset)
            for graph, offset in zip(graphs, offsets, strict=True)
        ]
        return Graph(*map(np.concatenate, zip(*reindexed, strict=True)))


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with unary log-potentials per feature and label, and pairwise log-potentials for chain and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    max_sweeps: int = 200

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return each token's marginal label probabilities. They are exact for documents whose graph is acyclic."""
        return _softmax(self._propagate(graph)[0]).T

    def fitted(self, graph: Graph, penalty: float, steps: int) -> SkipChainCRF:
        """Return a CRF fitted by maximum likelihood, with an L2 ``penalty`` on its distance from the current weights.

        Unknown labels are marginalized out: the gradient is the difference between the unclamped expected counts and
        the expected counts given the observed labels.
        """
        initial_weights = np.concatenate([self.unary, self.chain, self.skip])
        unclamped_graph = graph._replace(known=np.full(len(graph.known), UNKNOWN))

        def build_model(weights: np.ndarray) -> SkipChainCRF:
            return SkipChainCRF(
                *np.split(weights, [len(self.unary), -len(self.skip)]), self.max_sweeps
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            expected_counts = build_model(weights)._expected_counts
            return (
                expected_counts(unclamped_graph)
                - expected_counts(graph)
                + penalty * (weights - initial_weights)
            )

        return build_model(minimize_rprop(compute_gradient, initial_weights, steps))

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run loopy belief propagation.

        Return the log-beliefs by label and token, and the forward and backward messages for chain and skip edges.
        A message is recomputed only when its sender's belief has changed. Each sweep therefore skips converged
        tokens, and a document's result does not depend on the other documents in the graph.
        """
        labels = np.arange(self.unary.shape[1])[:, None]
        beliefs = sum(self.unary.T[:, feature_ids] for feature_ids in graph.features.T)
        beliefs = np.where(
            (graph.known == UNKNOWN) | (graph.known == labels),
            beliefs,
            _IMPOSSIBLE_LOG_POTENTIAL,
        )
        directions = []
        for edges, potential in (
            (graph.chain, np.exp(self.chain)),
            (graph.skips, np.exp(self.skip)),
        ):
            directions += [
                (edges[:, 0], edges[:, 1], potential.T),
                (edges[:, 1], edges[:, 0], potential),
            ]
        messages = [
            np.zeros((len(labels), len(senders))) for senders, _, _ in directions
        ]
        changed = np.ones(len(graph.known), bool)
        for _ in range(self.max_sweeps):
            if not changed.any():
                break
            pending, changed = changed, np.zeros_like(changed)
            for direction, (senders, receivers, potential) in enumerate(directions):
                active_edges = np.flatnonzero(pending[senders])
                new_messages = np.log(
                    potential
                    @ _softmax(
                        beliefs[:, senders[active_edges]]
                        - messages[direction ^ 1][:, active_edges]
                    )
                )
                deltas = (
                    new_messages
                    - new_messages[0]
                    - messages[direction][:, active_edges]
                )
                messages[direction][:, active_edges] += deltas
                for belief, delta in zip(beliefs, deltas, strict=True):
                    np.add.at(belief, receivers[active_edges], delta)
                changed[
                    receivers[
                        active_edges[
                            np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE
                        ]
                    ]
                ] = True
        return beliefs, messages

    def _expected_counts(self, graph: Graph) -> np.ndarray:
        beliefs, messages = self._propagate(graph)
        counts = [np.zeros_like(self.unary)]
        for feature_ids in graph.features.T:
            np.add.at(counts[0], feature_ids, _softmax(beliefs).T)
        edge_types = (
            (graph.chain, self.chain, messages[:2]),
            (graph.skips, self.skip, messages[2:]),
        )
        for edges, log_potential, (forward, backward) in edge_types:
            left_probs = _softmax(beliefs[:, edges[:, 0]] - backward)
            right_probs = _softmax(beliefs[:, edges[:, 1]] - forward)
            potential = np.exp(log_potential)
            counts.append(
                potential
                * (
                    (left_probs / (left_probs * (potential @ right_probs)).sum(axis=0))
                    @ right_probs.T
                )
            )
        return np.concatenate(counts)


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(log_weights - log_weights.max(axis=0), -200.0))
    return weights / weights.sum(axis=0)
