"""The LCP interval tree of a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

A longest common prefix (LCP) interval is a range of sorted suffixes that share a prefix and then
diverge. The prefix is a maximal repeat if the suffixes are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from xxhash import xxh3_64_intdigest

# Sentinel used when the preceding byte differs between suffixes or doesn't exist.
MIXED_LEFT_CONTEXT = -1


class LcpInterval:
    """The range of suffixes that start with ``prefix``.

    ``members`` holds the document id and start offset of each suffix directly in the interval, plus
    the earliest suffix of each child. ``children`` holds the child interval ids. An interval is
    ``partial`` if it touches a scan boundary and may extend beyond it.
    """

    def __init__(
        self, prefix: bytes, left_context: int | None = None, members=(), size: int = 0
    ) -> None:
        self.prefix = prefix
        self.left = left_context
        self.size = size
        self.members: list[tuple[int, int]] = list(members)
        self.children: list[int] = []
        self.partial = False

    def id(self) -> int:
        """Return a hash of the prefix, which is stable across scans that overlap this interval."""
        return xxh3_64_intdigest(self.prefix) - 2**63

    def take(self, other: LcpInterval) -> None:
        """Merge in a child interval, or additional suffixes equal to the prefix."""
        self.left = (
            other.left if self.left in (None, other.left) else MIXED_LEFT_CONTEXT
        )
        self.size += other.size
        if len(other.prefix) == len(self.prefix):
            self.members += other.members
        else:
            self.members.append(min(other.members))
            if other.size > 1:
                self.children.append(other.id())


def scan_lcp_intervals(
    suffixes: Iterable[LcpInterval], min_length: int, is_full_scan: bool
) -> Iterator[LcpInterval]:
    """Yield intervals with a prefix of at least ``min_length`` in post-order, using a stack scan.

    If ``is_full_scan`` is false, ``suffixes`` is one slice of the suffix array. Intervals containing
    its first or last suffix are marked ``partial`` and count only their completed children. To
    complete them, sort the partial intervals from all slices like suffixes and run a full scan.
    """
    stack: list[LcpInterval] = []
    for suffix in suffixes:
        if stack:
            lcp_length = common_prefix_length(stack[-1].prefix, suffix.prefix)
            yield from _close_intervals(
                stack, lcp_length if lcp_length >= min_length else 0
            )
        else:
            suffix.partial = not is_full_scan
        if stack and len(stack[-1].prefix) == len(suffix.prefix):
            stack[-1].take(suffix)
        else:
            stack.append(suffix)
    for interval in stack:
        interval.partial = not is_full_scan
    yield from _close_intervals(stack, 0)


def _close_intervals(
    stack: list[LcpInterval], lcp_length: int
) -> Iterator[LcpInterval]:
    """Pop and finalize the intervals whose prefix is longer than the LCP with the next suffix."""
    while stack and len(stack[-1].prefix) > lcp_length:
        interval = stack.pop()
        if lcp_length and (not stack or len(stack[-1].prefix) < lcp_length):
            stack.append(LcpInterval(interval.prefix[:lcp_length]))
            stack[-1].partial = interval.partial
        if stack and not interval.partial:
            stack[-1].take(interval)
        if interval.size >= (1 if interval.partial else 2):
            yield interval


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix of ``a`` and ``b``."""
    start, step, limit = 0, 128, min(len(a), len(b))
    while start < limit:
        end = min(start + step, limit)
        if a[start:end] != b[start:end]:
            diff_bits = int.from_bytes(a[start:end], "big") ^ int.from_bytes(
                b[start:end], "big"
            )
            return end - (diff_bits.bit_length() + 7) // 8
        start, step = end, 2 * step
    return limit
