"""Keys along a Hilbert curve."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the curve of each row of whole numbers below 2**bits; columns times bits must stay below 64.

    Reflections and swaps turn each quadrant, from the coarsest on; the turned
    coordinates, read bit by bit across the columns, are the Gray code of the place.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    code = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            code = code << 1 | (axis >> level) & 1
    shift = 1
    while shift < 64:
        code ^= code >> shift
        shift *= 2
    return code
