"""A log-bilinear trigram model in NumPy, trained by noise-contrastive estimation (NCE).

The predicted vector is the sum of the two previous tokens' embeddings, each multiplied by its position
matrix. A target's score s is the dot product of its embedding with that vector, plus its bias, and

    P(target | context) = prior(target) exp(s) / Z(context).

NCE distinguishes true targets from noise sampled from the prior, so training never needs Z (Mnih and Teh, 2012).
"""

from math import prod

import numpy as np

from newsvane.llm.linear import sigmoid
from newsvane.llm.ragged import sizes_to_offsets

CONTEXT_TOKENS = 2

_NOISE_SAMPLES = 8
_EXAMPLES_PER_NOISE_GROUP = 64
_EXAMPLES_PER_STEP = 8192
_LEARNING_RATE = 0.1
_INITIAL_SCALE = 0.05
_TARGETS_PER_BATCH = 1024


class LogBilinear:
    """Log-bilinear model whose weights are views of one flat ``parameters`` array, for easy model averaging."""

    def __init__(
        self,
        prior: np.ndarray,
        context_count: int,
        width: int,
        parameters: np.ndarray | None = None,
    ):
        self.prior = prior
        self._context_count = context_count
        self._width = width
        shapes = [
            (context_count, width),
            (CONTEXT_TOKENS, width, width),
            (len(prior), width),
            (len(prior),),
        ]
        offsets = sizes_to_offsets([prod(shape) for shape in shapes])
        needs_init = parameters is None
        if needs_init:
            parameters = np.random.default_rng(0).normal(
                scale=_INITIAL_SCALE, size=offsets[-1]
            )
        self.parameters = parameters.astype(np.float32)
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, offsets[1:-1]), shapes)
        )
        self.context_vectors, self.positions, self.target_vectors, self.biases = views
        if needs_init:
            self.positions += np.eye(width, dtype=np.float32)
            self.biases[:] = 0

    def __reduce__(self):
        return type(self), (
            self.prior,
            self._context_count,
            self._width,
            self.parameters,
        )

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        return LogBilinear(self.prior, self._context_count, self._width, parameters)

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        """Return the predicted vector for each column of ``contexts``."""
        last, second_last = self.context_vectors @ self.positions
        return last.take(contexts[0], axis=0) + second_last.take(contexts[1], axis=0)

    def scores(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        scores = self.biases[targets]
        for start in range(0, len(targets), _EXAMPLES_PER_STEP):
            batch = slice(start, start + _EXAMPLES_PER_STEP)
            vectors = self.target_vectors.take(targets[batch], axis=0)
            scores[batch] += np.einsum(
                "ij,ij->i", self.predicted(contexts[:, batch]), vectors
            )
        return scores

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log Z for every pair of context tokens.

        exp(s) factorises by context position, so summing over all targets is a matrix product.
        """
        last, second_last = self.context_vectors @ self.positions
        target_weights = (self.prior * np.exp(self.biases)).astype(np.float32)
        total = np.zeros((len(last), len(second_last)))
        for start in range(0, len(target_weights), _TARGETS_PER_BATCH):
            batch = slice(start, start + _TARGETS_PER_BATCH)
            vectors = self.target_vectors[batch].T
            total += (np.exp(last @ vectors) * target_weights[batch]) @ np.exp(
                second_last @ vectors
            ).T
        return np.log(total).astype(np.float32)

    def contrast_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for ``targets`` against the ``noise`` samples.

        Each row of ``noise`` is shared by an equal-sized group of examples, so the noise term is a matrix product.
        """
        predicted = self.predicted(contexts)
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        true_vectors = self.target_vectors.take(targets, axis=0)
        noise_vectors = self.target_vectors.take(noise, axis=0)
        predicted_groups = predicted.reshape(len(noise), -1, self._width)
        grad_true = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, true_vectors)
                + self.biases[targets]
                - log_noise_ratio
            )
            - 1
        )
        grad_noise = sigmoid(
            predicted_groups @ noise_vectors.mT
            + (self.biases[noise] - log_noise_ratio)[:, None, :]
        )

        grad_predicted = grad_true[:, None] * true_vectors + (
            grad_noise @ noise_vectors
        ).reshape(predicted.shape)
        grad_projected = np.stack(
            [
                _sum_rows_by_group(context_ids, grad_predicted, self._context_count)
                for context_ids in contexts
            ]
        )
        candidate_ids = np.concatenate([targets, noise.ravel()])
        grad_vectors = np.concatenate(
            [
                grad_true[:, None] * predicted,
                (grad_noise.mT @ predicted_groups).reshape(-1, self._width),
            ]
        )
        gradients = [
            (grad_projected @ self.positions.mT).sum(axis=0),
            self.context_vectors.T @ grad_projected,
            _sum_rows_by_group(candidate_ids, grad_vectors, len(self.prior)),
            np.bincount(
                candidate_ids,
                np.concatenate([grad_true, grad_noise.sum(axis=1).ravel()]),
                len(self.prior),
            ),
        ]
        return np.concatenate(
            [gradient.ravel() for gradient in gradients], dtype=np.float32
        )


class AdagradTrainer:
    """Trains a copy of the given model with Adagrad."""

    def __init__(self, start: LogBilinear, seed: list[int]):
        self.model = start.with_parameters(start.parameters)
        self._random = np.random.default_rng(seed)
        self._cumulative_prior = np.cumsum(start.prior)[:-1]
        self._squares = np.ones_like(start.parameters)
        self._scratch = np.empty_like(start.parameters)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the shuffled examples, repeating a few to pad the last noise group."""
        indices = self._random.permutation(len(targets))
        indices = np.resize(
            indices, len(indices) + -len(indices) % _EXAMPLES_PER_NOISE_GROUP
        )
        for start in range(0, len(indices), _EXAMPLES_PER_STEP):
            batch_indices = indices[start : start + _EXAMPLES_PER_STEP]
            uniform_samples = self._random.random(
                (len(batch_indices) // _EXAMPLES_PER_NOISE_GROUP, _NOISE_SAMPLES)
            )
            noise = np.searchsorted(self._cumulative_prior, uniform_samples)
            gradient = self.model.contrast_gradient(
                contexts[:, batch_indices], targets[batch_indices], noise
            )
            self._squares += np.square(gradient, out=self._scratch)
            gradient *= np.divide(
                _LEARNING_RATE,
                np.sqrt(self._squares, out=self._scratch),
                out=self._scratch,
            )
            self.model.parameters -= gradient


def _sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, group_count: int
) -> np.ndarray:
    width = rows.shape[1]
    sums = np.zeros(group_count * width, rows.dtype)
    np.add.at(
        sums, (group_ids[:, None] * width + np.arange(width)).ravel(), rows.ravel()
    )
    return sums.reshape(group_count, width)
