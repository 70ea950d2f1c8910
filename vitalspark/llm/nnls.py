"""Non-negative least squares (NNLS) for a wide, sparse matrix whose columns are sums of a few unit vectors."""

import numpy as np

_TOLERANCE = 1e-9


def solve_nnls(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||A @ x - target||``, using the Lawson-Hanson active-set method.

    Column ``j`` of ``A`` has a 1 at each row index in ``columns[j]``; duplicate indices are summed. Row 0 is
    padding and is excluded from the fit. The solution has at most as many positive entries as there are rows.
    """
    scale = max(float(target[1:].max(initial=0)), 1.0)
    scaled_target = np.concatenate(([0.0], target[1:] / scale))
    row_indices = np.ascontiguousarray(columns.T)
    active_set = _ActiveSet(columns, scaled_target)
    coeffs = np.zeros(0)
    for _ in range(10 * len(target)):
        gradient = active_set.residual(coeffs)[row_indices].sum(axis=0)
        gradient[active_set.members] = 0
        entering = int(gradient.argmax())
        if gradient[entering] <= _TOLERANCE or not active_set.add(entering):
            break
        coeffs = np.append(coeffs, 0.0)
        while (candidate := active_set.solve()).min() <= 0:
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop its column.
            infeasible = np.flatnonzero(candidate <= 0)
            steps = coeffs[infeasible] / np.maximum(
                coeffs[infeasible] - candidate[infeasible], np.finfo(float).tiny
            )
            leaving = int(infeasible[steps.argmin()])
            coeffs = coeffs + steps.min() * (candidate - coeffs)
            coeffs[leaving] = coeffs[-1]
            coeffs = coeffs[:-1]
            active_set.replace_by_last(leaving)
        coeffs = candidate
    solution = np.zeros(len(columns))
    solution[active_set.members] = coeffs * scale
    return solution


class _ActiveSet:
    """The active columns and a square factor ``root``, where ``root @ root.T`` is their inverse Gram matrix.

    Updating the factor incrementally makes each step quadratic in the number of columns; solving from scratch
    would be cubic.
    """

    def __init__(self, columns: np.ndarray, target: np.ndarray):
        self.columns = columns
        self.target = target
        self.members = np.zeros(0, np.int64)
        self._space = np.zeros((len(target), len(target)))

    @property
    def root(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def residual(self, coeffs: np.ndarray) -> np.ndarray:
        """Return the target minus the sum of the active columns weighted by ``coeffs``."""
        rows = self.columns[self.members]
        residual = self.target - np.bincount(
            rows.ravel(), np.repeat(coeffs, rows.shape[1]), len(self.target)
        )
        residual[0] = 0
        return residual

    def solve(self) -> np.ndarray:
        """Return the unconstrained least-squares coefficients of the active columns."""
        return self.root @ (self._products(self.target) @ self.root)

    def add(self, column: int) -> bool:
        """Append a column to the active set, or return False if it is linearly dependent on the active columns."""
        vector = np.bincount(self.columns[column], minlength=len(self.target)).astype(
            float
        )
        vector[0] = 0
        projection = self._products(vector) @ self.root
        orthogonal_norm_sq = vector @ vector - projection @ projection
        if orthogonal_norm_sq <= _TOLERANCE:
            return False
        size = len(self.members)
        self._space[size, :size] = 0
        self._space[: size + 1, size] = np.append(self.root @ -projection, 1) / np.sqrt(
            orthogonal_norm_sq
        )
        self.members = np.append(self.members, column)
        return True

    def replace_by_last(self, index: int) -> None:
        """Remove the active column at ``index`` and move the last one into its position.

        A Householder reflection zeroes that row of ``root`` except in the last column, which is then dropped.
        """
        root = self.root
        reflector = root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, reflector * (2 / (reflector @ reflector)))
        root[index], self.members[index] = root[-1], self.members[-1]
        self.members = self.members[:-1]

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return vector[self.columns[self.members]].sum(axis=1)
