"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag of instances has one label. Each instance is encoded and assigned a gated attention weight,
and the attention-weighted mean of the encodings is scored.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelrisk.llm.training import Adam

HIDDEN_UNITS = 16
ATTENTION_UNITS = 8

_TRAINING_STEPS = 600
_BAGS_PER_BATCH = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class EncodedInstances(NamedTuple):
    """Per-instance encodings, tanh and sigmoid activations, and unnormalised attention weights."""

    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, input_dim: int, seed: int) -> "AttentionNetwork":
        """Initialise a network with a zero output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (input_dim, HIDDEN_UNITS),
            "signal": (HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": (HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": (ATTENTION_UNITS,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {"encoder_bias": HIDDEN_UNITS, "output": HIDDEN_UNITS, "output_bias": 1}
        return cls(weights | {name: np.zeros(size) for name, size in sizes.items()})

    def train(self, bags: list[np.ndarray], labels: np.ndarray, seed: int) -> None:
        """Minimise the log loss over random mini-batches. Each bag needs at least one instance."""
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.weights, _LEARNING_RATE, _WEIGHT_DECAY)
        for step in range(_TRAINING_STEPS if bags else 0):
            optimiser.rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            batch = rng.choice(
                len(bags), min(_BAGS_PER_BATCH, len(bags)), replace=False
            )
            optimiser.step(self.gradients([bags[i] for i in batch], labels[batch]))

    def encode(self, instances: np.ndarray) -> EncodedInstances:
        """Encode instances and compute their unnormalised attention weights.

        Both branches lie in [-1, 1], so the exponential cannot overflow and sums can be
        accumulated incrementally.
        """
        weights = self.weights
        hidden = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(hidden @ weights["signal"])
        gate = _sigmoid(hidden @ weights["gate"])
        return EncodedInstances(
            hidden, signal, gate, np.exp((signal * gate) @ weights["attention"])
        )

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for attention-pooled encodings."""
        return _sigmoid(pooled @ self.weights["output"] + self.weights["output_bias"])

    def gradients(
        self, bags: list[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the bags' mean log loss with respect to the weights."""
        weights = self.weights
        instances = np.concatenate(bags)
        bag_ids = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        bag_offsets = bag_ids.searchsorted(np.arange(len(bags)))

        hidden, signal, gate, attention = self.encode(instances)
        attention = attention / np.add.reduceat(attention, bag_offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
        error = (self.score(pooled) - labels) / len(bags)

        weighted_error = error[bag_ids] * attention
        grad_logit = weighted_error * ((hidden - pooled[bag_ids]) @ weights["output"])
        grad_product = np.outer(grad_logit, weights["attention"])
        grad_signal = grad_product * gate * (1 - signal**2)
        grad_gate = grad_product * signal * gate * (1 - gate)
        grad_hidden = np.outer(weighted_error, weights["output"])
        grad_hidden += grad_signal @ weights["signal"].T + grad_gate @ weights["gate"].T
        grad_encoder = grad_hidden * (1 - hidden**2)
        return {
            "encoder": instances.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "signal": hidden.T @ grad_signal,
            "gate": hidden.T @ grad_gate,
            "attention": grad_logit @ (signal * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
