"""Maximum-entropy next-symbol model with hashed context features and a hierarchical softmax.

Symbols are the leaves of a Huffman tree of classes, each with `width` members. A symbol's probability is the product
of one softmax per class on its path, so frequent symbols are cheap to evaluate and the tree grows with the vocabulary.
Symbols in the same group (`kinds`) share a subtree and group-level features, so rare symbols benefit from similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from salesweave.llm.arrays import mix, downcast_unsigned, remainder, find_runs
from salesweave.llm.weights import PackedWeights

# Each feature combines the symbols at these lags: a bigram, a trigram and two skip-grams.
WORD_FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))
# These features combine the symbols' group ids instead.
KIND_FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, WORD_FEATURE_LAGS + KIND_FEATURE_LAGS))

# The word ids preceding each token and their group ids, with one row per lag from 1 to CONTEXT_LENGTH.
History = tuple[np.ndarray, np.ndarray]

_STEP_TOKENS = 1024
# Number of tokens whose contexts and paths are computed at a time.
_CHUNK_TOKENS = 16 * _STEP_TOKENS
_LOG2_E = np.float32(np.log2(np.e))
# A weight row's learning rate decays with the square root of its update count divided by this value.
_DECAY_VISITS = 32


def _build_class_tree(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the `prior` and `slots` of a ClassTree by merging the lowest-weight nodes until only the root remains."""
    num_classes = -(-(len(counts) - 1) // (width - 1))
    prior = np.zeros((num_classes, width), np.float32)
    slots = np.zeros(len(counts) + num_classes, np.int64)
    padding = np.full(num_classes * (width - 1) + 1 - len(counts), -1)
    nodes = np.append(padding, np.arange(len(counts)))
    weights = np.append(0 * padding, counts)
    num_built = 0
    while num_built < num_classes:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        # Nodes no heavier than the first new class are all merged before it, so build their classes in one batch.
        classes = num_built + np.arange(
            np.searchsorted(weights, weights[:width].sum(), "right") // width
        )
        child_weights = weights[: len(classes) * width].reshape(-1, width)
        prior[classes] = child_weights / child_weights.sum(axis=1, keepdims=True).clip(
            1
        )
        slots[nodes[: child_weights.size]] = num_built * width + np.arange(
            child_weights.size
        )
        nodes = np.append(nodes[child_weights.size :], len(counts) + classes)
        weights = np.append(weights[child_weights.size :], child_weights.sum(axis=1))
        num_built = num_built + len(classes)
    slots[-1] = -1
    return prior, slots


def _build_kind_tree(
    counts: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build one subtree per symbol group with `_build_class_tree`, then a top-level tree over their roots."""
    priors, slot_assignments, num_built = [], [], 0

    def add_subtree(nodes: np.ndarray, weights: np.ndarray) -> int:
        nonlocal num_built
        prior, slots = _build_class_tree(weights, width)
        nodes = np.append(nodes, len(counts) + num_built + np.arange(len(prior)))
        priors.append(prior)
        slot_assignments.append((nodes[:-1], slots[:-1] + num_built * width))
        num_built += len(prior)
        return nodes[-1]

    order = np.argsort(group_ids, kind="stable")
    starts = find_runs(group_ids[order])[0]
    roots = [
        add_subtree(members, counts[members]) for members in np.split(order, starts[1:])
    ]
    add_subtree(np.array(roots), np.add.reduceat(counts[order], starts))
    slots = np.full(len(counts) + num_built, -1, np.min_scalar_type(-num_built * width))
    for nodes, node_slots in slot_assignments:
        slots[nodes] = node_slots
    return np.vstack(priors), slots


@dataclass(frozen=True)
class ClassTree:
    """Hierarchical softmax tree. `prior` holds each class's base probabilities; weight rows start at `first_row`.

    `slots` maps every symbol, followed by every class, to its flat index in `prior`. The root maps to -1.
    """

    prior: np.ndarray
    slots: np.ndarray
    first_row: int = 0

    @classmethod
    def of(cls, counts: np.ndarray, width: int, first_row: int) -> ClassTree:
        return cls(*_build_class_tree(counts, width), first_row)

    @property
    def symbol_count(self) -> int:
        return len(self.slots) - len(self.prior)

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every slot on the symbols' paths to the root, and the corresponding indices into `symbols`."""
        slots = self.slots.take(symbols).astype(np.int64)
        token_idx = np.arange(len(symbols))
        levels = []
        while len(slots):
            levels.append((slots, token_idx))
            parent_slots = self.slots[self.symbol_count :].take(
                slots // self.prior.shape[1]
            )
            non_root_idx = np.flatnonzero(parent_slots >= 0)
            slots = parent_slots.take(non_root_idx).astype(np.int64)
            token_idx = token_idx.take(non_root_idx)
        return tuple(map(np.concatenate, zip(*levels)))


@dataclass(frozen=True)
class MaxEnt:
    """Model whose active feature `weights` adjust the priors of `tree`, or of a subtree below one of its symbols.

    Methods accept either the concatenated symbols of complete texts, or arbitrary symbols with their `history`.
    """

    tree: ClassTree
    kinds: np.ndarray
    weights: np.ndarray | PackedWeights

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        width: int,
        rows_per_feature: int,
        group_ids: np.ndarray | None = None,
    ) -> MaxEnt:
        """Create a unigram model with probabilities proportional to `counts`. Requires at least two symbols."""
        group_ids = downcast_unsigned(
            np.arange(len(counts)) if group_ids is None else group_ids
        )
        weights = PackedWeights(
            len(WORD_FEATURE_LAGS + KIND_FEATURE_LAGS) * rows_per_feature, width
        )
        return cls(
            ClassTree(*_build_kind_tree(counts, group_ids, width)), group_ids, weights
        )

    @property
    def width(self) -> int:
        return self.tree.prior.shape[1]

    @property
    def end(self) -> int:
        """The end-of-text symbol. It has the highest id and also pads the context before the start of a text."""
        return self.tree.symbol_count - 1

    def history(
        self, symbols: np.ndarray, word_ids: np.ndarray | None = None
    ) -> History:
        """Build each token's context. `word_ids` distinguishes words sharing a symbol and must keep the `end` id."""
        lagged = np.full((2, CONTEXT_LENGTH, len(symbols)), self.end, np.uint32)
        for context, ids in zip(
            lagged, (symbols if word_ids is None else word_ids, symbols)
        ):
            context[0, 1:] = ids[:-1]
            for prev_lag, next_lag in pairwise(context):
                np.copyto(next_lag[1:], prev_lag[:-1], where=prev_lag[1:] != self.end)
        return lagged[0], np.array([self.kinds.take(context) for context in lagged[1]])

    def _places(self, history: History, rows_per_feature: int) -> np.ndarray:
        """Hash each context to a base row in its feature's weight block. Its class rows follow consecutively."""
        buckets = []
        for context, features in zip(history, (WORD_FEATURE_LAGS, KIND_FEATURE_LAGS)):
            hashes = {
                lag: mix(context[lag - 1].astype(np.int64) << 8 | lag)
                for lag in range(1, CONTEXT_LENGTH + 1)
            }
            buckets += [
                remainder(sum(hashes[lag] for lag in lags), rows_per_feature)
                for lags in features
            ]
        return np.array(buckets, np.uint32)

    def decisions(
        self,
        symbols: np.ndarray,
        history: History | None = None,
        subtree: ClassTree | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each mini-batch's path decisions as (token indices, priors, targets, weight rows by feature)."""
        tree, history = subtree or self.tree, history or self.history(symbols)
        rows_per_feature = len(self.weights) // len(
            WORD_FEATURE_LAGS + KIND_FEATURE_LAGS
        )
        feature_offsets = (
            rows_per_feature
            * np.arange(len(WORD_FEATURE_LAGS + KIND_FEATURE_LAGS))[:, None]
        )
        for start in range(0, len(symbols), _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            buckets = self._places(
                tuple(context[:, chunk] for context in history), rows_per_feature
            )
            slots, token_idx = tree.paths(symbols[chunk])
            steps = (token_idx // _STEP_TOKENS).astype(np.uint8)
            order = np.argsort(steps, kind="stable")
            slots = slots.take(order)
            token_idx = token_idx.take(order)
            nodes = slots // self.width
            targets = remainder(slots, self.width)
            node_offsets = remainder(tree.first_row + nodes, rows_per_feature).astype(
                np.uint32
            )
            for step, (batch_start, length) in enumerate(
                zip(*find_runs(steps.take(order)))
            ):
                batch = slice(batch_start, batch_start + length)
                rows = buckets.take(token_idx[batch], axis=1)
                rows += node_offsets[batch]
                # Acts as a modulo: unsigned subtraction wraps, so the difference is smaller only past the block's end.
                np.minimum(rows, rows - rows_per_feature, out=rows)
                priors = tree.prior.take(nodes[batch], axis=0)
                yield token_idx[batch] - step * _STEP_TOKENS, priors, targets[
                    batch
                ], feature_offsets + rows

    @cached_property
    def _factors(self) -> np.ndarray:
        """Exponentiated weights, cached so that inference multiplies them instead of calling exp for every token."""
        weights = np.array(self.weights)
        return np.exp(weights, out=weights)

    def log10_probabilities(
        self,
        symbols: np.ndarray,
        history: History | None = None,
        subtree: ClassTree | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its text."""
        log_probs = []
        for token_idx, scores, targets, rows in self.decisions(
            symbols, history, subtree
        ):
            for feature_rows in rows:
                scores *= self._factors.take(feature_rows, axis=0)
            target_probs = scores[np.arange(len(scores)), targets] / np.einsum(
                "ij->i", scores
            )
            log_probs.append(
                np.bincount(token_idx, np.log10(target_probs, dtype=np.float64))
            )
        return np.concatenate(log_probs)


class SGDTrainer:
    """Trainer that runs stochastic gradient ascent on the likelihood, using a local copy of a model's `weights`.

    The softmax gradient is the observed outcome minus the expected one. Sampling from the softmax gives an unbiased
    estimate of the expectation, so each update touches two weights instead of the whole row.
    """

    def __init__(self, start: MaxEnt, learning_rate: float, seed: int = 0) -> None:
        # An unpickled array has its own dtype instance, which makes `np.add.at` take a 10x slower code path.
        self.weights = np.array(start.weights).view(np.float32)
        self.visits = np.zeros(len(start.weights), np.int64)
        self._start = start
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)

    @property
    def model(self) -> MaxEnt:
        return replace(self._start, weights=self.weights.copy())

    def _draw(self, priors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        logits *= _LOG2_E
        scores = np.exp2(logits, out=logits)
        scores *= priors
        cumulative = np.tri(self._start.width, dtype=np.float32) @ scores.T
        return (
            cumulative < cumulative[-1] * self._random.random(len(priors), np.float32)
        ).sum(axis=0, dtype=np.int16)

    def learn(
        self,
        symbols: np.ndarray,
        history: History | None = None,
        subtree: ClassTree | None = None,
    ) -> None:
        flat_weights = self.weights.ravel()
        for _, priors, targets, rows in self._start.decisions(
            symbols, history, subtree
        ):
            samples = self._draw(priors, rows)
            # Features use disjoint rows, so iterate in reverse to reuse the rows still in the CPU cache.
            for feature_rows in rows[::-1]:
                np.add.at(self.visits, feature_rows, 1)
                update_counts = self.visits.take(feature_rows)
                row_offsets = feature_rows * self._start.width
                step_sizes = self._learning_rate / np.sqrt(
                    1 + update_counts.astype(np.float32) / _DECAY_VISITS
                )
                np.add.at(flat_weights, row_offsets + targets, step_sizes)
                np.subtract.at(flat_weights, row_offsets + samples, step_sizes)
