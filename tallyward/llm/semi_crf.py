"""A batched semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 is "outside" and covers one token. Any
other label covers up to ``max_segment_length`` tokens, and is scored by hashed features of the
*whole* segment. Dynamic programming chooses boundaries and labels jointly, advancing all sequences
in a batch by one token per time step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyward.llm.words import counts_to_offsets, group_ids_and_positions
from tallyward.session import register_module_by_value

FEATURE_BITS = 17

# Approximate number of end tokens scored per chunk, regardless of sequence length.
SCORED_AT_ONCE = 4096

_LOG_ZERO = -1e9

register_module_by_value(__name__)


class Segments(NamedTuple):
    """Candidate segments: an index into the requested end tokens, a length and feature indices."""

    ending: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Batch:
    """Sequences with consecutively indexed tokens, and a candidate segment lookup by end token."""

    lengths: np.ndarray
    segments_ending_at: Callable[[np.ndarray], Segments]

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token indices in time-major order, and the offsets of each time step."""
        _, positions = group_ids_and_positions(self.lengths)
        return np.argsort(positions, kind="stable"), counts_to_offsets(
            np.bincount(positions)
        )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_values, -50)).sum(axis=axis)
    ) + max_values.squeeze(axis)


class SemiCrf:
    """A semi-Markov CRF with per-label hashed feature weights and label transition weights."""

    def __init__(self, labels: int, max_segment_length: int) -> None:
        self.labels = labels
        self.longest = max_segment_length
        self.weights = np.zeros((1 << FEATURE_BITS, labels - 1), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def scores(self, tokens: int, segments: Segments) -> np.ndarray:
        """Return segment scores indexed by end token, length minus one, and label."""
        scores = np.full((tokens, self.longest, self.labels), _LOG_ZERO, np.float32)
        scores[:, 0, 0] = 0
        weight_sums = sum(
            self.weights.take(feature_ids, axis=0)
            for feature_ids in segments.features.T
        )
        scores[segments.ending, segments.length - 1, 1:] = weight_sums
        return scores

    def _scored_steps(self, batch: Batch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order, offsets = batch.steps()
        chunk_start = chunk_end = 0
        for step in range(len(offsets) - 1):
            start, end = offsets[step : step + 2]
            if end > chunk_end:
                chunk_start = start
                chunk_end = min(max(end, start + SCORED_AT_ONCE), len(order))
                scores = self.scores(
                    chunk_end - chunk_start,
                    batch.segments_ending_at(order[chunk_start:chunk_end]),
                )
            yield order[start:end], scores[
                start - chunk_start : end - chunk_start, : step + 1
            ]

    def decode(self, batch: Batch) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding and return each entity's first token, last token and label."""
        shape = (batch.lengths.sum(), self.labels)
        best_scores = np.zeros(shape)
        prefix_scores = np.zeros(shape)
        start_offsets = np.zeros(shape, np.int16)
        backpointers = np.zeros(shape, np.int16)
        for step, (tokens, scores) in enumerate(self._scored_steps(batch)):
            path_scores = scores + self._openings(prefix_scores, tokens, step)
            best_scores[tokens], start_offsets[tokens] = path_scores.max(
                axis=1
            ), path_scores.argmax(axis=1)
            next_scores = best_scores[tokens][:, :, None] + self.transitions
            prefix_scores[tokens], backpointers[tokens] = next_scores.max(
                axis=1
            ), next_scores.argmax(axis=1)

        entities = []
        offsets = counts_to_offsets(batch.lengths).tolist()
        for start, end in zip(offsets, offsets[1:]):
            last = end - 1
            label = int(best_scores[last].argmax())
            while last >= start:
                first = last - int(start_offsets[last, label])
                if label:
                    entities.append((first, last, label))
                last = first - 1
                label = int(backpointers[first - 1, label])
        return sorted(entities)

    def _openings(
        self, prefix_scores: np.ndarray, tokens: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the prefix score, including the transition, for each segment length and label."""
        lengths = np.arange(1, min(step + 1, self.longest) + 1)
        incoming_scores = prefix_scores[tokens[:, None] - lengths]
        if step < self.longest:
            incoming_scores[:, step] = self.transitions[0]
        return incoming_scores

    def marginals(
        self, batch: Batch, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward.

        The backward pass propagates probability from the end of each sequence to the alternatives
        that the forward pass summed over.
        """
        order, offsets = batch.steps()
        steps = list(enumerate(np.split(order, offsets[1:-1])))
        forward, prefix_scores, next_label_probs, end_probs = np.zeros(
            (4, len(order), self.labels), np.float32
        )
        for step, tokens in steps:
            path_scores = scores[tokens, : step + 1] + self._openings(
                prefix_scores, tokens, step
            )
            forward[tokens] = _logsumexp(path_scores, 1)
            prefix_scores[tokens] = _logsumexp(
                forward[tokens][:, :, None] + self.transitions, 1
            )

        final_tokens = counts_to_offsets(batch.lengths)[1:] - 1
        end_probs[final_tokens] = np.exp(
            forward[final_tokens] - _logsumexp(forward[final_tokens], 1)[:, None]
        )
        segment_probs = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        for step, tokens in reversed(steps):
            log_probs = (
                forward[tokens][:, :, None]
                + self.transitions
                - prefix_scores[tokens][:, None]
            )
            transition_probs = (
                np.exp(np.maximum(log_probs, -30)) * next_label_probs[tokens][:, None]
            )
            transition_counts += transition_probs.sum(axis=0)
            end_probs[tokens] += transition_probs.sum(axis=2)
            path_scores = scores[tokens, : step + 1] + self._openings(
                prefix_scores, tokens, step
            )
            log_probs = np.maximum(path_scores - forward[tokens][:, None], -30)
            segment_probs[tokens, : step + 1] = step_probs = (
                np.exp(log_probs) * end_probs[tokens][:, None]
            )
            next_label_probs[
                tokens[:, None] - np.arange(1, min(step, self.longest) + 1)
            ] += step_probs[:, :step]
            transition_counts[0] += step_probs[:, step:].sum(axis=(0, 1))
        return segment_probs, transition_counts

    def fit(
        self,
        examples: Sequence[tuple[Batch, Iterable[tuple[int, int, int]]]],
        epochs: int = 3,
        learning_rate: float = 0.4,
    ) -> SemiCrf:
        """Maximize the likelihood of the labelled entities with AdaGrad, one batch per update."""
        training_batches = [
            (
                batch,
                batch.segments_ending_at(np.arange(batch.lengths.sum())),
                sorted(entities),
            )
            for batch, entities in examples
            if len(batch.lengths)
        ]
        squared_grad_sums = [
            np.full_like(params, 0.1) for params in (self.weights, self.transitions)
        ]
        for batch, segments, entities in training_batches * epochs:
            score_grad, transition_grad = self.marginals(
                batch, self.scores(batch.lengths.sum(), segments)
            )
            _subtract_observed_counts(batch, entities, score_grad, transition_grad)
            errors = score_grad[segments.ending, segments.length - 1, 1:]
            above_threshold = np.abs(errors).max(axis=1) > 1e-4
            feature_ids, inverse = np.unique(
                segments.features[above_threshold].ravel(), return_inverse=True
            )
            errors = np.repeat(
                errors[above_threshold], segments.features.shape[1], axis=0
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse, label_errors, len(feature_ids))
                    for label_errors in errors.T
                ]
            )
            for params, squared_grad_sum, rows, gradient in (
                (self.weights, squared_grad_sums[0], feature_ids, weight_grad),
                (self.transitions, squared_grad_sums[1], slice(None), transition_grad),
            ):
                squared_grad_sum[rows] += gradient**2
                params[rows] -= (
                    learning_rate * gradient / np.sqrt(squared_grad_sum[rows])
                )
        return self


def _subtract_observed_counts(
    batch: Batch,
    entities: Iterable[tuple[int, int, int]],
    segment_counts: np.ndarray,
    transition_counts: np.ndarray,
) -> None:
    """Convert expected counts to the gradient of the negative log likelihood, in place."""
    labels = np.zeros(len(segment_counts), int)
    is_segment_start = np.ones(len(segment_counts), bool)
    for first, last, label in entities:
        segment_counts[last, last - first, label] -= 1
        labels[first : last + 1], is_segment_start[first + 1 : last + 1] = label, False
    prev_labels = np.roll(labels, 1)
    prev_labels[counts_to_offsets(batch.lengths)[:-1]] = 0
    np.subtract.at(
        transition_counts, (prev_labels[is_segment_start], labels[is_segment_start]), 1
    )
