"""Jaccard thresholds in integer arithmetic, so that a pair exactly on the threshold is a match.

The methods take integers, NumPy arrays of int64, or (but for the two with `//`) columns of longs.
"""

from fractions import Fraction


def as_fraction(threshold: float) -> Fraction:
    """A threshold above 0 and at most 1, exactly as it was written."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


class Jaccard:
    """What follows for two sets whose similarity is at least `threshold`."""

    def __init__(self, threshold: float) -> None:
        self._over, self._under = as_fraction(threshold).as_integer_ratio()

    def reached(self, shared, size, other_size):
        """Whether sets of these sizes match if they share so many elements."""
        return shared * (self._over + self._under) >= (size + other_size) * self._over

    def smallest_partner(self, size):
        """The least size of a matching set, and the least number of elements shared with it."""
        return -(-size * self._over // self._under)

    def largest_partner(self, size, shared):
        """The greatest size of a matching set that shares at most `shared` elements."""
        return shared * (self._over + self._under) // self._over - size

    def in_prefix(self, rest, size):
        """Whether the first shared element can be the one from which `rest` elements are left."""
        return rest * self._under >= size * self._over
