"""Connected components of the links that one task finds."""

from __future__ import annotations

import numpy as np


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in the links a[i] - b[i] and, for each, the smallest id connected to it."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        lowest = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, lowest)
        np.minimum.at(new, b, lowest)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new
