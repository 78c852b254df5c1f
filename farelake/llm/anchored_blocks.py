"""Cut texts into blocks that equal passages share, wherever they stand.

Every window of ``window`` bytes has an anchor: its run of ``gram`` bytes with
the smallest hash.  The anchor depends on the window's bytes alone, so equal
windows in different texts have equal anchors at the same distance.  Windows
in a row with one anchor form a block.  Two windows can only be equal if their
blocks' anchors are, and equal blocks have all their windows in common.
"""

from __future__ import annotations

import numpy as np

from farelake.llm.text_hashing import _power_tables, mixed, segment_hashes


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Blocks of a run of texts: anchor hash, hash of the block's bytes, its
    text's row, its first window's start in ``data``, how many windows it has,
    and its anchor's distance from that start."""
    n, width = len(data) - window + 1, window - gram + 1
    nothing = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return (nothing,) * 6
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    grams = mixed((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])
    # The hash's upper half orders grams, and the place breaks ties to the left.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:n], least[width - reach:width - reach + n])
    anchors = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)[:n]
    whole = np.arange(n) + window <= offsets[rows + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new & whole)
    if not len(starts):
        return (nothing,) * 6
    ends = np.append(np.flatnonzero(new), n)
    ends = ends[np.searchsorted(ends, starts, side="right")]
    ends = np.minimum(ends, offsets[rows[starts] + 1] - window + 1)
    return grams[anchors[starts]].view(np.int64), segment_hashes(data, starts, ends + window - 1).view(np.int64), rows[starts], starts, ends - starts, anchors[starts] - starts
