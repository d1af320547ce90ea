"""Sorted runs of byte strings: front coding for the shuffle, and a k-way merge using longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, bytes]

_HEADER = struct.Struct("<HHH")
_EXHAUSTED = (-1, b"", b"")


def common_prefix(string: bytes, other: bytes, start: int = 0) -> int:
    """Return the LCP length of two strings, assuming that their first `start` bytes match."""
    min_len = min(len(string), len(other))
    for stop in (min(start + 16, min_len), min_len):
        if difference := int.from_bytes(string[start:stop]) ^ int.from_bytes(
            other[start:stop]
        ):
            return stop - (difference.bit_length() + 7) // 8
        start = stop
    return min_len


def front_code(records: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Encode sorted `(string, payload)` records, omitting the prefix each string shares with the previous one."""
    parts, previous = [], b""
    for string, payload in records:
        lcp = common_prefix(previous, string)
        parts += (
            _HEADER.pack(lcp, len(string) - lcp, len(payload)),
            string[lcp:],
            payload,
        )
        previous = string
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[Entry]:
    """Decode the entries of a front-coded run."""
    offset, string = 0, b""
    while offset < len(run):
        lcp, suffix_len, payload_len = _HEADER.unpack_from(run, offset)
        payload_start = offset + _HEADER.size + suffix_len
        string = string[:lcp] + run[payload_start - suffix_len : payload_start]
        offset = payload_start + payload_len
        yield lcp, string, run[payload_start:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with an LCP-aware loser tree. Every run must be non-empty.

    Each node stores the LCP of its loser and the winner of that comparison. After the overall winner is emitted, the
    next candidate and every loser on its path to the root have LCPs relative to the same string, so the one with the
    longer LCP sorts first. Strings are compared only on a tie, and only past the common prefix.
    """
    if not runs:
        return
    num_runs = len(runs)
    heads = [next(run) for run in runs]

    def compare_heads(index: int, other: int, lcp: int) -> tuple[int, int, int]:
        left, right = heads[index][1], heads[other][1]
        lcp = common_prefix(left, right, lcp)
        return (
            (index, other, lcp)
            if left[lcp : lcp + 1] <= right[lcp : lcp + 1]
            else (other, index, lcp)
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1], 0
        )

    winner, winner_lcp = winners[1], 0
    while winner_lcp >= 0:
        yield winner_lcp, heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner_lcp = heads[winner][0]
        node = (winner + num_runs) // 2
        while node:
            if loser_lcps[node] > winner_lcp:
                winner, losers[node], winner_lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcps[node],
                    winner_lcp,
                )
            elif loser_lcps[node] == winner_lcp >= 0:
                winner, losers[node], loser_lcps[node] = compare_heads(
                    winner, losers[node], winner_lcp
                )
            node //= 2
