"""Order MinHash sketching and banded sequence alignment for near-duplicate detection.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019),
using word shingles as k-mers.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import xxhash

from edgemeter.llm.batches import chained, hash_words

_CELLS_PER_BATCH = 2**20
_ROWS_PER_BATCH = 64
_INITIAL_BAND_MARGIN = 32
_WORD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate text detector based on Order MinHash.

    Similarity is matches / (matches + insertions + deletions) in the optimal alignment of two
    shingle sequences. It equals the Jaccard similarity if the shared shingles appear in the same
    order, and is lower if passages have been reordered.

    Each of the `sketches` holds the `picks` smallest shingles under its own hash function, in text
    order. With the defaults, a pair at the threshold shares no sketch with probability 0.00003.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    sketches: int = 20

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle hashes in text order. Short texts are padded to one shingle."""
        word_hashes = hash_words(text)
        if len(word_hashes) < self.shingle_words:
            word_hashes = np.pad(
                word_hashes, (0, self.shingle_words - len(word_hashes))
            )
        num_shingles = len(word_hashes) - self.shingle_words + 1
        hashes = word_hashes[:num_shingles]
        for offset in range(1, self.shingle_words):
            hashes = (
                hashes * _WORD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        return hashes

    def labelled_shingles(self, text: bytes) -> np.ndarray:
        """Hash each shingle together with its number of previous occurrences."""
        shingles = self.shingles(text)
        sorted_shingles = np.sort(shingles)
        labels = np.zeros(len(shingles), np.intp)
        if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
            prior_counts = np.arange(len(shingles)) - sorted_shingles.searchsorted(
                sorted_shingles
            )
            labels[shingles.argsort(kind="stable")] = prior_counts
        return chained(shingles, labels).view(np.int64)

    def sketch(self, text: bytes) -> tuple[bytes, int, np.ndarray]:
        """Return a digest of all shingles, the shingle count, and one hash per sketch."""
        labelled = self.labelled_shingles(text)
        sketch_size = min(self.picks, len(labelled))
        batch_size = max(_CELLS_PER_BATCH // len(labelled), 1)
        positions = []
        for start in range(0, self.sketches, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * labelled
            positions.append(
                np.sort(ranks.argpartition(sketch_size - 1)[:, :sketch_size])
            )
        selected = labelled[np.concatenate(positions)]
        hashes = map(xxhash.xxh3_64_intdigest, selected, range(self.sketches))
        sketches = np.fromiter(hashes, np.uint64).view(np.int64)
        return xxhash.xxh3_128_digest(labelled), len(labelled), sketches

    def are_similar(self, left: bytes, right: bytes) -> bool:
        """Return whether the similarity meets the threshold, widening the band until conclusive."""
        shorter, longer = sorted((self.shingles(left), self.shingles(right)), key=len)
        min_matches = ceil(
            (len(shorter) + len(longer)) * self.threshold / (1 + self.threshold) - 1e-9
        )
        sorted_longer = np.sort(longer)
        if (
            sorted_longer.take(sorted_longer.searchsorted(shorter), mode="clip")
            == shorter
        ).sum() < min_matches:
            return False
        # Any alignment with enough matches stays within `max_margin` of the main diagonals.
        max_margin = len(shorter) - min_matches
        margin = _INITIAL_BAND_MARGIN
        while (
            count_matches_in_band(shorter, longer, min(margin, max_margin))
            < min_matches
        ):
            if margin >= max_margin:
                return False
            margin *= 4
        return True

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per sketch, each defining a permutation of the 64-bit hashes."""
        seeds = np.arange(self.sketches, dtype=np.uint64)
        return chained(seeds, seeds).view(np.int64) | 1


def count_matches_in_band(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Count matches in an alignment at least as good as any within `margin` of the main diagonals.

    Uses the bit-parallel LCS algorithm of Allison and Dix (1986): each row of the DP table is one
    integer, with a bit set where the match count increases. Only the bits within the band are kept.
    """
    row_bits = band_start = committed_matches = 0
    for batch_start in range(0, len(shorter), _ROWS_PER_BATCH):
        shift = max(batch_start - margin, 0) - band_start
        committed_matches += (row_bits & ((1 << shift) - 1)).bit_count()
        row_bits = row_bits >> shift
        band_start = band_start + shift
        band = longer[
            band_start : batch_start
            + _ROWS_PER_BATCH
            + len(longer)
            - len(shorter)
            + margin
        ]
        match_matrix = (
            shorter[batch_start : batch_start + _ROWS_PER_BATCH, None] == band
        )
        for mask in np.packbits(match_matrix, axis=1, bitorder="little"):
            combined_bits = row_bits | int.from_bytes(mask.tobytes(), "little")
            row_bits = combined_bits & ~(combined_bits - (row_bits << 1 | 1))
    return committed_matches + row_bits.bit_count()
