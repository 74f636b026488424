"""Loss functions for gradient boosting: per-row gradients and leaf values.

Leaf values are computed from summary statistics that can be merged across blocks.
"""

import math
from dataclasses import dataclass

import numpy as np

from zonecast.models.trees import Sums

FIXED_POINT_STEP = 2.0**-16
# Multiplying by this is as exact as dividing by FIXED_POINT_STEP, and faster.
FIXED_POINT_SCALE = 1 / FIXED_POINT_STEP

_EXACT_BITS = 53
_UNIT_COUNT = np.ones((1, 1), int)


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Round to fixed-point precision so that sums are exact in any order and partitioning cannot affect the fit."""
    return np.rint(values * FIXED_POINT_SCALE) * FIXED_POINT_STEP


def pack_complex(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Pack two arrays into one complex array so that both can be summed in a single pass."""
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imag
    return packed


@dataclass(frozen=True)
class PoissonLoss:
    """Poisson loss for predicting the mean of a count. Scores are log rates."""

    log_link = True

    def pulls(
        self, labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's residual (negative gradient) and weight (Hessian)."""
        rates = to_fixed_point(np.exp(scores))
        return labels - rates, rates

    def mark(self, labels: np.ndarray) -> float | None:
        """Return a per-row offset that exceeds the label total and keeps sums exact, or None if there is none."""
        offset = 2.0 ** (_EXACT_BITS - len(labels).bit_length())
        return (
            offset
            if labels.dtype.kind == "u"
            and int(labels.max(initial=0)) * len(labels) < offset
            else None
        )

    def tallies(
        self, labels: np.ndarray, scores: np.ndarray, offset: float
    ) -> np.ndarray:
        """Pack each row's rate and label. ``offset`` exceeds the label total, so sums also encode the row count."""
        return pack_complex(to_fixed_point(np.exp(scores)), labels + offset)

    def measures(self, sums: np.ndarray, offset: float) -> tuple[np.ndarray, ...]:
        """Unpack summed ``tallies`` into row counts, residual sums and weight sums."""
        row_counts = np.floor(sums.imag / offset)
        return row_counts, sums.imag - row_counts * offset - sums.real, sums.real

    def summarise(self, labels: np.ndarray, scores: np.ndarray) -> Sums:
        """Return the observed and predicted totals."""
        return Sums(
            np.zeros(1),
            np.array([[labels.sum()], [to_fixed_point(np.exp(scores)).sum()]]),
        )

    summarise_whole = summarise

    def summary_from(self, totals: list[float]) -> Sums:
        """Derive the summary from a node's row count, residual sum and weight sum, avoiding a scan of its rows."""
        _, residual, weight = totals
        return Sums(np.zeros(1), np.array([[residual + weight], [weight]]))

    def step(self, summary: Sums, smoothing: float = 1.0) -> float:
        """Return the log-rate update: the smoothed log ratio of the observed total to the predicted total."""
        observed, predicted = summary.values[:, 0]
        return math.log((observed + smoothing) / (predicted + smoothing))


@dataclass(frozen=True)
class QuantileLoss:
    """Pinball loss for predicting one quantile of a count. Scores are counts."""

    quantile: float
    log_link = False

    def pulls(
        self, labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's residual and unit weight. Ties have zero gradient, so zeros cannot stall training."""
        errors = labels - scores
        residual_by_sign = to_fixed_point(
            np.array([self.quantile - 1, 0, self.quantile])
        )
        return residual_by_sign.take(
            (errors >= 0).view(np.uint8) + (errors > 0), mode="wrap"
        ), np.ones(len(labels))

    def mark(self, labels: np.ndarray) -> float | None:
        """Return a per-row offset above twice the total absolute residual, or None if sums would be inexact."""
        offset = 2.0 ** (len(labels).bit_length() + 1)
        return (
            offset
            if len(labels) * (offset + 1) * FIXED_POINT_SCALE < 2**_EXACT_BITS
            else None
        )

    def tallies(
        self, labels: np.ndarray, scores: np.ndarray, offset: float
    ) -> np.ndarray:
        """Return each row's residual plus ``offset``, so that sums also encode the row count."""
        return self.pulls(labels, scores)[0] + offset

    def measures(self, sums: np.ndarray, offset: float) -> tuple[np.ndarray, ...]:
        """Unpack summed ``tallies`` into row counts, residual sums and weight sums."""
        row_counts = np.rint(sums / offset)
        return row_counts, sums - row_counts * offset, row_counts

    def summarise(self, labels: np.ndarray, scores: np.ndarray) -> Sums:
        """Count the occurrences of each distinct error."""
        errors, counts = np.unique(labels - scores, return_counts=True)
        return Sums(errors, counts[None])

    def summarise_whole(self, labels: np.ndarray, scores: np.ndarray) -> Sums:
        """Summarise a complete leaf by selecting only the error at the quantile, which avoids a full sort."""
        errors = labels - scores
        rank = int(self.quantile * len(labels))
        errors.partition(rank)
        return Sums(errors[rank : rank + 1], _UNIT_COUNT)

    def summary_from(self, totals: list[float]) -> None:
        """Return None, since a quantile cannot be derived from totals."""

    def step(self, summary: Sums, smoothing: float = 1.0) -> float:
        """Return the quantile of the errors. No smoothing is needed."""
        cumulative_counts = summary.values[0].cumsum()
        return float(
            summary.keys[
                cumulative_counts.searchsorted(
                    int(self.quantile * cumulative_counts[-1]), "right"
                )
            ]
        )


Loss = PoissonLoss | QuantileLoss
