"""Set similarity join filters for a Jaccard threshold, using exact integer arithmetic.

The prefix, length and positional filters follow Xiao, Wang, Lin and Yu (WWW 2008).
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


class JaccardThreshold:
    """Necessary conditions for a pair of sets to reach the given Jaccard similarity."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a threshold lies above 0 and up to 1, not at {similarity}"
            )
        ratio = Fraction(similarity).limit_denominator(10**6)
        self._shared = ratio.numerator
        self._union = ratio.denominator

    def prefix_length(self, size: Column) -> Column:
        """Return the length of the prefix of a sorted set that must overlap every similar set."""
        max_unmatched = F.call_function(
            "div", size * (self._union - self._shared), F.lit(self._union)
        )
        return (max_unmatched + 1).cast("int")

    def sizes_fit(self, left_size: Column, right_size: Column) -> Column:
        """Length filter: check that the set sizes are close enough to meet the threshold."""
        return (left_size * self._union >= right_size * self._shared) & (
            right_size * self._union >= left_size * self._shared
        )

    def positions_fit(
        self,
        left_size: Column,
        left_position: Column,
        right_size: Column,
        right_position: Column,
    ) -> Column:
        """Positional filter: check that enough elements remain from the first match onwards."""
        max_overlap = F.least(left_size - left_position, right_size - right_position)
        return self.is_reached(max_overlap, left_size, right_size)

    def distance_fits(
        self, distance: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether the threshold allows a symmetric difference of `distance` elements."""
        upper_bound = (left_size + right_size) * (self._union - self._shared)
        return distance.cast("bigint") * (self._union + self._shared) <= upper_bound

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether sets of these sizes with `overlap` common elements meet the threshold."""
        lower_bound = (left_size + right_size) * self._shared
        return overlap.cast("bigint") * (self._union + self._shared) >= lower_bound
