"""Task-local occupancy tracking for one room, spot or table during request processing."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable


class DisjointIntervals:
    """Sorted, non-overlapping closed integer intervals, each with an owner."""

    def __init__(
        self,
        starts: Iterable[int] = (),
        ends: Iterable[int] = (),
        owners: Iterable = (),
    ):
        self.los = list(starts)
        self.his = list(ends)
        self.owners = list(owners)

    def meeting(self, lo: int, hi: int) -> list:
        """Return the owners of the intervals that overlap ``[lo, hi]``."""
        return self.owners[bisect_left(self.his, lo) : bisect_right(self.los, hi)]

    def hold(self, lo: int, hi: int, owner) -> None:
        """Insert an interval, which must not overlap an existing one."""
        index = bisect_left(self.los, lo)
        self.los.insert(index, lo)
        self.his.insert(index, hi)
        self.owners.insert(index, owner)

    def release(self, lo: int) -> None:
        """Remove the interval that starts at ``lo``."""
        index = bisect_left(self.los, lo)
        del self.los[index], self.his[index], self.owners[index]
