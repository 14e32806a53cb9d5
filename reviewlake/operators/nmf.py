"""Non-negative matrix factorisation kernels (NumPy), used inside Spark tasks.

The squared Frobenius loss ||X - WH||^2 is reduced with the multiplicative
updates of Lee and Seung (2001), which never increase it. ``nndsvda``
builds a deterministic start from a truncated SVD (Boutsidis and Gallopoulos
2008), filling zeros with the mean of X.
"""

from __future__ import annotations

import numpy as np

EPS = 1e-10


def nndsvda(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """SVD-based non-negative start for ``x`` (dense, non-negative)."""
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    w = np.zeros((x.shape[0], k))
    h = np.zeros((k, x.shape[1]))
    w[:, 0] = np.sqrt(s[0]) * np.abs(u[:, 0])
    h[0, :] = np.sqrt(s[0]) * np.abs(vt[0, :])
    for j in range(1, min(k, len(s))):
        a, b = u[:, j], vt[j, :]
        ap, an = np.maximum(a, 0), np.maximum(-a, 0)
        bp, bn = np.maximum(b, 0), np.maximum(-b, 0)
        pos = np.linalg.norm(ap) * np.linalg.norm(bp)
        neg = np.linalg.norm(an) * np.linalg.norm(bn)
        if pos >= neg:
            ua, va, m = ap / max(np.linalg.norm(ap), EPS), bp / max(np.linalg.norm(bp), EPS), pos
        else:
            ua, va, m = an / max(np.linalg.norm(an), EPS), bn / max(np.linalg.norm(bn), EPS), neg
        lam = np.sqrt(s[j] * m)
        w[:, j] = lam * ua
        h[j, :] = lam * va
    mean = x.mean()
    w[w < EPS] = mean
    h[h < EPS] = mean
    return w, h


def frobenius_loss(x: np.ndarray, w: np.ndarray, h: np.ndarray) -> float:
    r = x - w @ h
    return float((r * r).sum())


def factorize(x: np.ndarray, k: int, max_iter: int = 200, tol: float = 1e-4) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Dense NMF of a small matrix from an NNDSVDa start; returns W, H and losses."""
    w, h = nndsvda(x, k)
    losses = [frobenius_loss(x, w, h)]
    for it in range(max_iter):
        h *= (w.T @ x) / (w.T @ w @ h + EPS)
        w *= (x @ h.T) / (w @ (h @ h.T) + EPS)
        if (it + 1) % 10 == 0 or it == max_iter - 1:
            losses.append(frobenius_loss(x, w, h))
            if losses[0] > 0 and (losses[-2] - losses[-1]) / losses[0] < tol:
                break
    return w, h, losses


def least_squares(products: np.ndarray, gram: np.ndarray, max_sweeps: int = 2000) -> np.ndarray:
    """Rows ``w >= 0`` that minimise ``w G w' - 2 w p'`` for each row ``p`` of ``products``.

    Coordinates are set to their best value in turn, for all rows at once,
    until a sweep no longer moves any. A topic without weight gets none.
    """
    w = np.maximum(products @ np.linalg.pinv(gram), 0.0)
    used = np.flatnonzero(np.diag(gram) > EPS**2)
    w[:, np.setdiff1d(np.arange(len(gram)), used)] = 0.0
    for _ in range(max_sweeps):
        moved = 0.0
        for j in used:
            best = np.maximum(w[:, j] + (products[:, j] - w @ gram[:, j]) / gram[j, j], 0.0)
            moved = max(moved, float(np.abs(best - w[:, j]).max(initial=0.0)))
            w[:, j] = best
        if moved <= 1e-9 * w.max(initial=0.0):
            break
    return w
