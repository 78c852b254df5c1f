"""Front-coded runs of sorted strings and their merge with a loser tree.

A front-coded run stores each string as the length of the prefix it shares
with the one before and the bytes after it.  Merging uses those lengths: a
string of which it is known how much it shares with the last output is
compared with another only beyond what both share with it.
"""

from __future__ import annotations

from collections.abc import Iterator

Entry = tuple[bytes, object]


def common_prefix(one: bytes, other: bytes, start: int = 0) -> int:
    """Length of the common prefix, of which ``start`` bytes are known."""
    limit = min(len(one), len(other))
    while start < limit:
        step = min(16, limit - start)
        if one[start:start + step] == other[start:start + step]:
            start += step
        else:
            while one[start] == other[start]:
                start += 1
            return start
    return limit


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared lengths and rests of sorted strings."""
    shared, rests, before = [], [], b""
    for string in strings:
        n = common_prefix(before, string)
        shared.append(n)
        rests.append(string[n:])
        before = string
    return shared, rests


def merged_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded runs of ``shared, rest, payload``.  Yields ``shared,
    string, payload`` in order of the strings, the shared length being that
    with the string yielded before.

    Each waiting string keeps its shared length with the winner that it lost
    against, or with the last output on the path being replayed.  Of two such
    strings the one that shares more is smaller; only if both share equally
    much are bytes compared, from there on."""
    size = 1
    while size < len(runs):
        size *= 2
    # A leaf is [shared, string, payload, run]; None stands for an empty run.
    def following(run: int, before: bytes):
        entry = next(runs[run], None) if run < len(runs) else None
        if entry is None:
            return None
        shared, rest, payload = entry
        return [shared, before[:shared] + rest, payload, run]

    def play(one, other):
        """Winner and loser; the loser's shared length is then with the winner."""
        if one is None or other is None:
            return (other, one) if one is None else (one, other)
        if one[0] != other[0]:
            return (one, other) if one[0] > other[0] else (other, one)
        shared = common_prefix(one[1], other[1], one[0])
        if one[1][shared:shared + 1] <= other[1][shared:shared + 1]:
            other[0] = shared
            return one, other
        one[0] = shared
        return other, one

    losers: list = [None] * size
    level = [following(run, b"") for run in range(size)]
    width = size
    while width > 1:
        width //= 2
        played = [play(level[2 * k], level[2 * k + 1]) for k in range(width)]
        for k, (_, loser) in enumerate(played):
            losers[width + k] = loser
        level = [winner for winner, _ in played]
    winner = level[0]
    while winner is not None:
        shared, string, payload, run = winner
        yield shared, string, payload
        winner = following(run, string)
        node = (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
