"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 64


def byte_table(pattern: bytes):
    """Which of the 256 byte values a one-byte pattern such as ``rb"[a-z]"`` matches."""
    import re

    import numpy as np

    return np.array([bool(re.fullmatch(pattern, bytes([b]), re.DOTALL)) for b in range(256)])


def text_bytes(texts):
    """All bytes of an Arrow string array, and where each text starts (one more entry than texts); null is empty."""
    import numpy as np
    import pyarrow as pa

    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_bounds(data, offsets, table):
    """Start and end of each word, and the number of words before each text; no word crosses texts."""
    import numpy as np

    inside = table[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def mixed(a, b):
    """A 64-bit hash of two arrays of 64-bit values, in order."""
    import numpy as np

    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b * np.uint64(0xC2B2AE3D27D4EB4F))
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def lanes(data):
    """The eight bytes from each position on, as one number; zeros follow the end."""
    import numpy as np

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))


def word_hashes(data, starts, ends):
    """A 64-bit hash of each word."""
    import numpy as np
    from xxhash import xxh64_intdigest

    values, sizes = lanes(data), ends - starts
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = mixed(sizes.astype(np.uint64), values[starts] & masks[np.minimum(sizes, 8)])
    for at in range(8, LONG_WORD, 8):
        more = np.flatnonzero(sizes > at)
        if not len(more):
            return hashes
        hashes[more] = mixed(hashes[more], values[starts[more] + at] & masks[np.minimum(sizes[more] - at, 8)])
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return hashes


def window_hashes(values, width: int):
    """A 64-bit hash of each run of ``width`` neighbouring values."""
    import numpy as np

    count = len(values) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    whole, covered, level, span = None, 0, values, 1
    while True:
        if width & span:
            part = level[covered:covered + count]
            whole = part if whole is None else mixed(whole, part)
            covered += span
        if covered == width:
            return whole if width > 1 else whole.copy()
        level, span = mixed(level[:-span], level[span:]), 2 * span
