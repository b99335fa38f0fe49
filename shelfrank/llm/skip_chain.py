"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Adjacent tokens are connected as in a linear-chain CRF. All mentions of the same word connect to a hub, and all hubs
share one potential table. Hubs create cycles, so marginals are computed by running loopy belief propagation to
convergence.

A hub sends each mention the maximum evidence over the other mentions, which for two mentions is a plain skip edge.
Evidence is not summed, because enough mentions without a contextual cue would then outweigh one that has a cue, or
reinforce each other into an unsupported label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    softmax,
)
from shelfrank.llm.fitting import Adam

# Message routes and, for each one, the reverse route from receiver to sender.
_FORWARD, _BACKWARD, _HUB = range(3)
_REVERSE_ROUTES = (_BACKWARD, _FORWARD, _HUB)
# A message has converged once none of its log odds changes by more than this.
_TOLERANCE = 1e-3
# Later sweeps use a decaying step size to damp oscillations. The step sizes have an unbounded sum, so damping does not
# limit the total change in a message.
_UNDAMPED_SWEEPS = 32


class Graph(NamedTuple):
    """Hashed ``features[template, node]`` and ``[endpoint, edge]`` arrays: one per chain edge type, then skip edges.

    Each node has at most one outgoing and one incoming chain edge. Skip edges run from the first mention of a word,
    which represents its hub, to each other mention. The edges of a hub are stored contiguously.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainField:
    """A skip-chain CRF with ``weights[feature, label]`` and ``potentials[edge_type, a, b]``.

    ``weights`` has one row per ``known`` feature, followed by a row of zeros for unknown features. Label 0 is the
    background label. A hub also adds ``pull[label, 0]`` times its probability of a label to a mention's score, so
    strong evidence can have a large effect without weak evidence being amplified too.
    """

    known: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray
    pull: np.ndarray | float = 0.0

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        vocabulary: np.ndarray,
        *,
        steps: int
    ) -> "SkipChainField":
        """Maximise the likelihood under a Gaussian prior, using the beliefs to approximate the true marginals.

        Messages are warm-started from the previous step, so they converge together with the parameters.
        """
        shapes = (
            (len(vocabulary) + 1, label_count),
            (len(graph.edges), label_count, label_count),
            (label_count, 1),
        )
        model = cls(vocabulary, *(np.zeros(shape, np.float32) for shape in shapes))
        features = model._numbered(graph)
        targets = np.eye(label_count, dtype=np.float32).take(labels, axis=1)
        bp = _BeliefPropagation(graph, label_count)
        observed_counts = np.stack(
            [left @ right.T for left, right in bp.edge_ends(targets)]
        )
        # Initialise from label frequencies so rare features need not each learn that most nodes have label 0.
        frequencies = (
            np.stack(
                [np.bincount(features[0], row, len(model.weights)) for row in targets],
                axis=1,
            )
            + 0.1
        )
        model.weights[:] = np.log(frequencies) - np.log(frequencies).mean(
            axis=1, keepdims=True
        )
        nodes = np.nonzero(features < len(vocabulary))[1].copy()
        feature_ids = features[features < len(vocabulary)].astype(np.intp)
        parameters = model.weights, model.potentials, model.pull
        optimiser = Adam(parameters, 0.25, steps)
        prior_precision = 0.05
        for _ in range(steps):
            factors = np.exp(model.potentials)
            bp.start(model._scores(features))
            bp.sweep(factors, model.pull)
            errors = (softmax(bp.beliefs, axis=0) - targets).astype(float)
            weight_grad = np.stack(
                [
                    np.bincount(feature_ids, row.take(nodes), len(model.weights))
                    for row in errors
                ],
                axis=1,
            )
            potential_grad = -observed_counts
            for edge_type, ((left, right), factor) in enumerate(
                zip(bp.edge_ends(), factors)
            ):
                potential_grad[edge_type] += factor * (
                    left / (left * (factor @ right)).sum(axis=0) @ right.T
                )
            pull_grad = (errors.take(bp.mentions, axis=1) * bp.at_hubs()).sum(
                axis=1, keepdims=True
            )
            # An uninformative mention must not penalise one that has a contextual cue.
            pull_grad[0] = potential_grad[-1, 0] = potential_grad[-1, :, 0] = 0
            gradients = weight_grad, potential_grad, pull_grad
            optimiser.step(
                [
                    grad + prior_precision * param
                    for grad, param in zip(gradients, parameters)
                ]
            )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probabilities ``[label, node]``.

        Convergence is tracked per message, so disconnected components never affect each other.
        """
        bp = _BeliefPropagation(graph, self.weights.shape[1])
        factors = np.exp(self.potentials)
        sweeps = 0
        bp.start(self._scores(self._numbered(graph)))
        while bp.pending.any():
            sweeps += 1
            bp.sweep(factors, self.pull, step=min(1.0, _UNDAMPED_SWEEPS / sweeps))
        return softmax(bp.beliefs, axis=0)

    def _numbered(self, graph: Graph) -> np.ndarray:
        feature_ids = pc.index_in(
            graph.features.ravel(), pa.array(self.known)
        ).fill_null(len(self.known))
        return np.asarray(feature_ids).reshape(graph.features.shape)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            sum(self.weights.take(row, axis=0) for row in features).T
        )


class _BeliefPropagation:
    """Belief propagation state: log ``beliefs[label, node]`` and ``pending[route, node]`` flags for unsent updates."""

    def __init__(self, graph: Graph, label_count: int) -> None:
        *self._chains, (hubs, other_mentions) = graph.edges
        hub_starts = np.flatnonzero(is_run_start(hubs))
        node_count = graph.features.shape[1]
        self.mentions = np.insert(other_mentions, hub_starts, hubs[hub_starts])
        self._sizes = np.diff(hub_starts, append=len(hubs)) + 1
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._heard = np.zeros(
            (len(_REVERSE_ROUTES), label_count, node_count), np.float32
        )
        self.beliefs = np.zeros((label_count, node_count), np.float32)
        self.pending = np.zeros((len(_REVERSE_ROUTES), node_count), bool)

    def start(self, scores: np.ndarray) -> None:
        """Set new unary ``scores[label, node]``, keeping the messages already received."""
        self.beliefs = scores + self._heard.sum(axis=0)
        self.pending[:] = True

    def sweep(
        self, factors: np.ndarray, pull: np.ndarray | float, step: float = 1.0
    ) -> None:
        """Propagate pending messages along the chain in both directions, then through the hubs."""
        for route in (_FORWARD, _BACKWARD):
            pending = self._take_pending(route)
            for chain, factor in zip(self._chains, factors):
                edges, transition = (
                    (chain, factor.T) if route == _FORWARD else (chain[::-1], factor)
                )
                senders, receivers = edges.compress(pending.take(edges[0]), axis=1)
                changed = self._deliver(
                    route, receivers, transition @ self._told(route, senders), step
                )
                if step < 1:
                    self.pending[route, senders[changed]] = True
        has_pending = np.logical_or.reduceat(
            self._take_pending(_HUB).take(self.mentions), self._starts
        )
        skip_factor = factors[-1]
        sizes = self._sizes[has_pending]
        mentions = self.mentions[concat_ranges(self._starts[has_pending], sizes)]
        hub_starts = lengths_to_offsets(sizes)[:-1]
        hub_probs = _leave_one_out_max(self._told(_HUB, mentions), sizes)
        message = skip_factor.T @ hub_probs
        message[:, hub_starts] = skip_factor @ hub_probs.take(hub_starts, axis=1)
        changed = self._deliver(
            _HUB, mentions, message * np.exp(pull * hub_probs), step
        )
        if step < 1:
            self.pending[_HUB, mentions[changed]] = True

    def at_hubs(self) -> np.ndarray:
        """Return the probabilities ``[label, mention]`` that the hubs send to their ``mentions``."""
        return _leave_one_out_max(self._told(_HUB, self.mentions), self._sizes)

    def edge_ends(
        self, targets: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per edge type, the probabilities ``[label, edge]`` sent by each endpoint, or ``targets`` if given.

        At a hub, each mention has one edge to the aggregate of the other mentions.
        """

        def get_probs(route: int, nodes: np.ndarray) -> np.ndarray:
            return (
                self._told(route, nodes)
                if targets is None
                else targets.take(nodes, axis=1)
            )

        node_probs = get_probs(_HUB, self.mentions)
        hub_probs = _leave_one_out_max(node_probs, self._sizes)
        node_probs[:, self._starts], hub_probs[:, self._starts] = (
            hub_probs[:, self._starts],
            node_probs[:, self._starts],
        )
        return [
            *(
                (get_probs(_FORWARD, edges[0]), get_probs(_BACKWARD, edges[1]))
                for edges in self._chains
            ),
            (hub_probs, node_probs),
        ]

    def _take_pending(self, route: int) -> np.ndarray:
        pending, self.pending[route] = self.pending[route].copy(), False
        return pending

    def _told(self, route: int, senders: np.ndarray) -> np.ndarray:
        """Return each sender's cavity distribution: its belief excluding the message from its receiver."""
        return softmax(
            self.beliefs.take(senders, axis=1)
            - self._heard[_REVERSE_ROUTES[route]].take(senders, axis=1),
            axis=0,
        )

    def _deliver(
        self, route: int, receivers: np.ndarray, message: np.ndarray, step: float
    ) -> np.ndarray:
        """Apply a damped update towards ``message`` and return a mask of receivers that changed beyond tolerance."""
        deltas = step * (
            np.log(message / message[0]) - self._heard[route].take(receivers, axis=1)
        )
        for belief, incoming, delta in zip(
            self.beliefs[1:], self._heard[route, 1:], deltas[1:]
        ):
            np.add.at(belief, receivers, delta)
            np.add.at(incoming, receivers, delta)
        changed = np.abs(deltas).max(axis=0) > _TOLERANCE
        for outgoing_route, pending in enumerate(self.pending):
            if outgoing_route != _REVERSE_ROUTES[route]:
                pending[receivers[changed]] = True
        return changed


def _leave_one_out_max(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each column, return the per-label max (min for label 0) over the rest of its group, normalised to sum to 1."""
    values = np.vstack([-probabilities[:1], probabilities[1:]])
    starts = lengths_to_offsets(sizes)[:-1]
    group_max = np.maximum.reduceat(values, starts, axis=1)
    pooled = group_max.repeat(sizes, axis=1)
    is_max = values == pooled
    second_max = np.maximum.reduceat(np.where(is_max, -1, values), starts, axis=1)
    is_tied = np.add.reduceat(is_max, starts, axis=1, dtype=np.int32) > 1
    pooled = np.abs(
        np.where(
            is_max,
            np.where(is_tied, group_max, second_max).repeat(sizes, axis=1),
            pooled,
        )
    )
    return pooled / pooled.sum(axis=0)
