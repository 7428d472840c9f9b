"""Connected components of the rows that one task holds."""

from __future__ import annotations

import numpy as np


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least row index of each row's component under the links a[i] - b[i]."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label
