"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once. The high bits choose a bin, and every bin keeps its least hash (Li,
Owen and Zhang, 2012). An empty bin borrows from the first filled one on its own random probe
sequence, which is optimal densification (Shrivastava, 2017). Only the lowest bits of each bin are
stored, and the estimate allows for their agreeing by chance (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.llm.corpus import WORD_PATTERN, let, text

_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4
_HASH_BITS = 63


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of `bins` times `bits` bits over shingles of `shingle_words` words."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _PACK_BITS or self.bins.bit_count() != 1:
            raise InvalidArgumentError(
                f"bins must be a power of two from {_PACK_BITS} on"
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise InvalidArgumentError(
                "bits must be 1, 2, 4, 8 or 16, and shingles need a word"
            )

    def fingerprint(self, value: Column) -> Column:
        """The fingerprint of a text in hex digits. Spacing does not matter to it, but case does."""
        words = F.regexp_extract_all(value, F.lit(WORD_PATTERN), 0)
        hashes = F.sort_array(let(words, self._shingle_hashes))
        return let(let(let(hashes, self._least_per_bin), self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate from two fingerprints the Jaccard similarity of the shingles, from 0 to 1."""
        lowest_bits = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))

        def add_differences(total: Column, index: Column) -> Column:
            one, other = (
                F.conv(
                    F.substring(side, index * _PACK_DIGITS + 1, _PACK_DIGITS), 16, 10
                )
                for side in (left, right)
            )

            def differing_bins(difference: Column) -> Column:
                shifted = (
                    F.shiftright(difference, shift) for shift in range(self.bits)
                )
                any_bit = reduce(lambda some, more: some.bitwiseOR(more), shifted)
                return F.bit_count(any_bit.bitwiseAND(lowest_bits))

            return total + let(
                one.cast("long").bitwiseXOR(other.cast("long")), differing_bins
            )

        agreement = (
            1 - F.aggregate(self._pack_indexes(), F.lit(0), add_differences) / self.bins
        )
        chance = 2.0**-self.bits
        estimate = F.greatest((agreement - chance) / (1 - chance), F.lit(0.0))
        return F.when(left.isNotNull() & right.isNotNull(), estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_hash(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, self.shingle_words)), 1
            )

        last_start = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last_start), shingle_hash)

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, _HASH_BITS - (self.bins.bit_length() - 1))

    def _least_per_bin(self, ascending: Column) -> Column:
        def opens_bin(value: Column, index: Column) -> Column:
            return (index == 0) | (
                self._bin(value) != self._bin(F.get(ascending, index - 1))
            )

        return F.filter(ascending, opens_bin)

    def _densified(self, minima: Column) -> Column:
        def fill(filled: Column) -> Column:
            def value(own: Column) -> Column:
                probes = F.slice(self._probe_orders(), own * self.bins + 1, self.bins)
                lender = F.array_intersect(probes, filled)[0]
                source = F.when(F.array_contains(filled, own), own).otherwise(lender)
                return F.element_at(
                    minima, F.array_position(filled, source).cast("int")
                )

            return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), value)

        return let(
            F.transform(minima, lambda value: self._bin(value).cast("int")), fill
        )

    def _probe_orders(self) -> Column:
        """For each bin in turn, all bins in an independent random order, as one constant."""
        numbers = [str(number) for number in range(self.bins)]
        orders = (
            sorted(
                numbers,
                key=lambda other: xxhash.xxh3_64_intdigest(other.encode(), seed=own),
            )
            for own in range(self.bins)
        )
        return F.split(F.lit(",".join(map(",".join, orders))), ",").cast("array<int>")

    def _packed(self, values: Column) -> Column:
        per_pack = _PACK_BITS // self.bits

        def append(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits) + value.bitwiseAND(2**self.bits - 1)

        def pack(index: Column) -> Column:
            group = F.slice(values, index * per_pack + 1, per_pack)
            number = F.aggregate(group, F.lit(0).cast("long"), append)
            return F.lpad(F.hex(number), _PACK_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._pack_indexes(), pack), ""))

    def _pack_indexes(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _PACK_BITS - 1))


def with_fingerprint(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    column: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each whole text as `output`, without a shuffle.

    A text with fewer words than a shingle is one shingle, so null, empty and blank texts share a
    fingerprint. Equal texts and repeated rows get equal fingerprints. Other columns are carried
    along, nulls included, except one named like the output. No rows give no rows.
    """
    return docs.withColumn(output, fingerprinter.fingerprint(text(column)))
