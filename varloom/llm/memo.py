"""A compact table of token ids by fingerprint, kept by a Python worker between tasks."""

import numpy as np


class Memo:
    """Packed ids by 64-bit fingerprint of a byte string: sorted arrays of about 25 bytes an entry."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether it is there."""
        place = np.searchsorted(self.keys, keys)
        found = place < len(self.keys)
        found[found] = self.keys[place[found]] == keys[found]
        return place, found

    def add(self, keys: np.ndarray, packed: list[bytes]) -> None:
        """Add distinct keys that are not there yet."""
        count = np.fromiter((len(x) // 4 for x in packed), np.int64, len(packed))
        at = np.cumsum(count) - count + len(self.ids)
        order = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[order])
        self.keys, self.at, self.count = (np.insert(old, place, new[order]) for old, new in ((self.keys, keys), (self.at, at), (self.count, count)))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), "<u4")])

    def gather(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids at these places one after another, and how many each place has."""
        count = self.count[place]
        ends = np.cumsum(count)
        return self.ids[np.repeat(self.at[place] - ends + count, count) + np.arange(int(count.sum()))], count
