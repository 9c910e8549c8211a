"""Euclidean distances between a batch of points and a small set of centres.

Throughout this library a batch is a ``d x n`` array with one point per *column*, so that
NumPy's inner loops run along the long axis. Centres are ``k x d``, one per row, matching their
storage layout.
"""

import numpy as np

_FLOAT_MAX = np.finfo(float).max
# Maximum number of point-to-centre scores held in memory at once, regardless of the centre count.
_MAX_RANKING_CELLS = 1 << 17


def local_origin(centres: np.ndarray) -> np.ndarray:
    """Return the centre coordinate with the smallest magnitude in each dimension.

    Subtracting it removes an offset shared by all centres. Unlike subtracting their mean, it loses
    no precision when one centre is far from the rest.
    """
    return centres[np.abs(centres).argmin(axis=0), np.arange(centres.shape[1])]


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each column."""
    return np.einsum("an,an->n", points, points)


def exact_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the ``k x n`` squared distances, summing squared differences in a fixed order.

    Equal points get bitwise-identical results regardless of their position in the batch.
    Tie-breaking relies on this, and a matrix product does not guarantee it. Distances that
    overflow are clamped to the largest finite double.
    """
    distances = np.zeros((len(centres), points.shape[1]))
    diffs = np.empty_like(distances)
    with np.errstate(over="ignore", invalid="ignore"):
        for coordinates, centre_coordinates in zip(points, centres.T):
            np.subtract(coordinates, centre_coordinates[:, None], out=diffs)
            distances += np.square(diffs, out=diffs)
    return np.fmin(distances, _FLOAT_MAX, out=distances)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by the lowest index.

    Centres are ranked with a matrix product. Points whose two best scores are within that
    product's floating-point error fall back to `exact_squared_distances`.
    """
    (d, n), k = points.shape, len(centres)
    origin = local_origin(centres)
    centre_norms = squared_norms((centres - origin).T)
    # Augment the points with a row of ones so that a single product computes |c|^2 - 2 c.x.
    coefficients = np.column_stack([-2 * (centres - origin), centre_norms])
    augmented = np.empty((d + 1, n))
    augmented[d] = 1
    np.subtract(points, origin[:, None], out=augmented[:d])

    labels = np.empty(n, np.intp)
    centre_ids = np.arange(k, dtype=np.min_scalar_type(k))[:, None]
    chunk_size = max(1, _MAX_RANKING_CELLS // k)
    with np.errstate(over="ignore", invalid="ignore"):
        tolerance = 1e-12 * (squared_norms(augmented[:d]) + centre_norms.max())
        for start in range(0, n, chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = coefficients @ augmented[:, chunk]
            is_candidate = ~(scores > scores.min(axis=0) + tolerance[chunk])
            labels[chunk] = (is_candidate * centre_ids).max(axis=0)
            if np.count_nonzero(is_candidate) > is_candidate.shape[1]:
                near_ties = start + np.flatnonzero(is_candidate.sum(axis=0) > 1)
                labels[near_ties] = exact_squared_distances(
                    points[:, near_ties], centres
                ).argmin(axis=0)
    return labels
