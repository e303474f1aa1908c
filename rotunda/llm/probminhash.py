"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

The similarity measure follows Moulton and Jiang (2018) and reduces to set Jaccard similarity
when no shingle is repeated. Signatures use ProbMinHash (Ertl, 2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotunda.llm.batches import splitmix64, split_words, window_hashes

_DRAWS_PER_BATCH = 2**16
_SHINGLES_PER_PRODUCT = 2**12


class ShingleBag(NamedTuple):
    """The sorted, distinct shingle hashes of a text and their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray


def shingle_texts(texts: pa.Array, width: int) -> list[ShingleBag]:
    """Split each text into shingles of ``width`` lowercased words. A shorter or empty text yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    shingles_per_text = (
        (
            windows[start : stop - width + 1]
            if stop - start >= width
            else window_hashes(hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(words.bounds.tolist())
    )
    return [
        ShingleBag(*np.unique(shingles, return_counts=True))
        for shingles in shingles_per_text
    ]


def _flatten_bags(
    bags: Sequence[ShingleBag],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of shingle hashes, bag indices and weights normalized per bag."""
    bag_indices = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    counts = np.concatenate([bag.counts for bag in bags])
    return (
        np.concatenate([bag.shingles for bag in bags]),
        bag_indices,
        counts / np.bincount(bag_indices, counts)[bag_indices],
    )


def poisson_arrivals(
    shingles: np.ndarray, offset: int, count: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next ``count`` inter-arrival times and registers of each shingle's unit-rate Poisson process."""
    random_bits = splitmix64(
        shingles
        + splitmix64(np.arange(offset + 1, offset + count + 1, dtype=np.uint64))[
            :, None
        ]
    )
    gaps = -np.log(((random_bits >> 32) + 0.5) / 2**32)
    return gaps, ((random_bits & (2**32 - 1)) * size >> 32).view(np.int64)


def compute_signatures(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the first shingle to arrive in each of ``size`` registers.

    Each shingle generates arrivals in random registers at a rate equal to its weight. Sampling stops once
    it passes every register's earliest arrival, so a bag of n shingles takes about n + size * ln(size)
    draws. The probability that two bags match in a register equals their similarity.
    """
    shingles, bag_indices, rates = _flatten_bags(bags)
    min_times = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    last_times, num_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        count = max(1, min(num_drawn, _DRAWS_PER_BATCH // len(shingles)))
        gaps, registers = poisson_arrivals(shingles, num_drawn, count, size)
        times = last_times + (gaps.cumsum(axis=0) if count > 1 else gaps) / rates
        slots = (registers + bag_indices * size).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[slots])
        signatures[slots[min_indices]] = shingles[min_indices % len(shingles)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[bag_indices]
        )
        shingles = shingles[active]
        bag_indices = bag_indices[active]
        rates = rates[active]
        last_times = times[-1][active]
        num_drawn += count
    return signatures.reshape(-1, size)


def compute_band_keys(
    bags: Sequence[ShingleBag], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH key per bag and band. Two bags share a key if all registers in that band match."""
    registers = compute_signatures(bags, num_bands * rows_per_band).reshape(
        len(bags), num_bands, rows_per_band
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = splitmix64(keys + registers[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(left[j] / left[i], right[j] / right[i])."""
    _, left_indices, right_indices = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.counts[left_indices] / right.counts[right_indices])
    x = left.counts[left_indices][order]
    y = right.counts[right_indices][order]
    # After sorting by count ratio, the max is the right term for j < i and the left term for j >= i.
    left_sums = left.counts.sum() - (x.cumsum() - x)
    right_sums = right.counts.sum() - y.sum() + (y.cumsum() - y)
    return float(np.sum(1 / (left_sums / x + right_sums / y)))


def similarity_bounds(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Return pairwise upper bounds on similarity, which are exact when no shingle is repeated.

    If the shared shingles make up fractions a and b of the two bags' weights, the bound is ab / (a + b - ab).
    """
    shingles, bag_indices, normalized_weights = _flatten_bags(bags)
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    order = order[np.append(equals_next, False) | np.append(False, equals_next)]
    columns = np.unique(shingles[order], return_inverse=True)[1]
    overlap = np.zeros((len(bags), len(bags)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        weights = np.zeros((len(bags), columns[block][-1] - start + 1))
        weights[bag_indices[order[block]], columns[block] - start] = normalized_weights[
            order[block]
        ]
        overlap += weights @ np.sign(weights).T
    product = overlap * overlap.T
    return np.divide(
        product, overlap + overlap.T - product, out=product, where=product > 0
    )


def spanning_edges(
    bags: Sequence[ShingleBag], components: Sequence, threshold: float
) -> Iterator[tuple]:
    """Merge ``components`` linked by similarity >= ``threshold``; yield an edge from each non-root to its root (minimum ID)."""
    min_similarity = threshold - 1e-9
    component_ids = sorted(set(components))
    index_by_component = {
        component: index for index, component in enumerate(component_ids)
    }
    labels = np.array([index_by_component[component] for component in components])
    is_candidate = similarity_bounds(bags) >= min_similarity
    for i, bag in enumerate(bags):
        for j in np.flatnonzero(
            is_candidate[i, :i] & (labels[:i] != labels[i])
        ).tolist():
            if (
                labels[j] != labels[i]
                and probability_jaccard(bag, bags[j]) >= min_similarity
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return (
        (component, component_ids[label])
        for component, label in dict(zip(components, labels)).items()
        if component != component_ids[label]
    )
