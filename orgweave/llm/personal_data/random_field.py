"""Loopy belief propagation and training for a pairwise conditional random field (CRF).

Arrays have one row per label and one column per node or message, and hold a batch of documents.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orgweave.llm.arrays import counts_to_offsets

# The iteration count is fixed, so a document's labels do not depend on the other documents in its batch.
MESSAGE_PASSING_ITERATIONS = 6

_RATE, _MOMENTUM = 0.3, 0.85


class Edges(NamedTuple):
    """Edges that share a potential table. Messages from ``second`` to ``first`` are weighted by ``back_share``."""

    first: np.ndarray
    second: np.ndarray
    back_share: np.ndarray


class Graph(NamedTuple):
    """Node feature ids, with one row per feature template, and edges grouped by type."""

    features: np.ndarray
    edges: list[Edges]


class RandomField(NamedTuple):
    """CRF log potentials, indexed by (label, feature) for nodes and (type, first label, second label) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run sum-product message passing and return the marginals and cavity distributions.

        A cavity distribution is the belief at one endpoint of an edge, excluding the message from the other.
        They are ordered by edge type, with all ``first`` endpoints before all ``second`` endpoints.
        """
        first_nodes, second_nodes, reverse_weights = zip(*graph.edges)
        senders = np.concatenate(first_nodes + second_nodes)
        receivers = np.concatenate(second_nodes + first_nodes)
        message_weights = np.concatenate(
            [np.ones(len(senders) // 2), *reverse_weights], dtype=np.float32
        )
        edge_ranges = list(
            pairwise(
                counts_to_offsets([len(nodes) for nodes in first_nodes + second_nodes])
            )
        )
        potentials = np.exp(
            np.concatenate([self.edge_weights.transpose(0, 2, 1), self.edge_weights])
        )

        beliefs = unary = sum(
            self.node_weights.take(feature_ids, axis=1)
            for feature_ids in graph.features
        )
        messages = np.zeros((len(unary), len(senders)), np.float32)
        for _ in range(MESSAGE_PASSING_ITERATIONS):
            cavities = _softmax(
                beliefs.take(senders, axis=1)
                - np.roll(messages, len(senders) // 2, axis=1)
            )
            cavities = [cavities[:, start:end] for start, end in edge_ranges]
            messages = (
                np.log(
                    np.hstack(
                        [
                            potential @ cavity
                            for potential, cavity in zip(potentials, cavities)
                        ]
                    )
                )
                * message_weights
            )
            beliefs = unary + np.array(
                [np.bincount(receivers, row, unary.shape[1]) for row in messages],
                np.float32,
            )
        return _softmax(beliefs), cavities

    def _gradients(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts for the node features and the edge label pairs."""
        marginals, cavities = self._propagate(graph)
        feature_ids = graph.features.reshape(-1)
        num_features = self.node_weights.shape[1]
        node_grads = [
            np.bincount(feature_ids, np.tile(row, len(graph.features)), num_features)
            for row in marginals - targets
        ]
        edge_grads = []
        potentials = np.exp(self.edge_weights)
        for edges, potential, first, second in zip(
            graph.edges, potentials, cavities, cavities[len(potentials) :]
        ):
            expected = potential * (
                (first / (first * (potential @ second)).sum(axis=0)) @ second.T
            )
            edge_grads.append(
                expected - targets[:, edges.first] @ targets[:, edges.second].T
            )
        return np.array(node_grads), np.array(edge_grads)


def fit_random_field(
    graph: Graph,
    labels: np.ndarray,
    num_labels: int,
    num_features: int,
    steps: int = 100,
    l2: float = 0.05,
) -> RandomField:
    """Maximise the L2-regularised likelihood of ``labels`` using AdaGrad with momentum.

    The marginals are approximated by loopy belief propagation.
    """
    crf = RandomField(
        np.zeros((num_labels, num_features), np.float32),
        np.zeros((len(graph.edges), num_labels, num_labels), np.float32),
    )
    targets = np.eye(num_labels, dtype=np.float32)[:, labels]
    accumulators = [np.full(weights.shape, 1.0) for weights in crf]
    velocities = [np.zeros(weights.shape) for weights in crf]
    for _ in range(steps):
        for weights, accumulator, velocity, gradient in zip(
            crf, accumulators, velocities, crf._gradients(graph, targets)
        ):
            gradient = gradient + l2 * weights
            accumulator += gradient**2
            velocity[:] = _MOMENTUM * velocity - _RATE * gradient / np.sqrt(accumulator)
            weights += velocity
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
