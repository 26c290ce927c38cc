"""L2-regularized logistic regression fitted exactly by Newton's method on Spark.

For each binary task k the fit minimizes

    1/2 (|w|^2 + b^2) + C * sum_i log(1 + exp(-y_ik (w . x_i + b)))

with labels y_ik in {-1, +1}. The intercept is penalized like the weights (the
liblinear convention), which Spark ML's ``LogisticRegression`` does not offer, so the
solver is written here: every Newton iteration is one aggregate over the cached
training rows that returns the gradient and Hessian of all tasks at once (a few
numbers per task), and the small linear systems are solved on the driver. The
objective is strictly convex, so the optimum is unique and Newton converges to it
quadratically; a backtracking line search guards the first steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _softplus(m: Column) -> Column:
    """log(1 + exp(-m)), stable for large |m|."""
    return F.log1p(F.exp(-F.abs(m))) + F.greatest(-m, F.lit(0.0))


def _margin(theta: np.ndarray, zs: list[Column]) -> Column:
    out = F.lit(0.0)
    for t, z in zip(theta, zs):
        out = out + z * F.lit(float(t))
    return out


def _objective(df: DataFrame, thetas: list[np.ndarray], zs: list[Column], ys: list[Column], c: float) -> list[float]:
    aggs = [F.sum(_softplus(y * _margin(th, zs))).alias(f"loss{k}") for k, (th, y) in enumerate(zip(thetas, ys))]
    row = df.agg(*aggs).first()
    return [0.5 * float(th @ th) + c * float(row[f"loss{k}"] or 0.0) for k, th in enumerate(thetas)]


def _derivatives(df: DataFrame, thetas: list[np.ndarray], zs: list[Column], ys: list[Column], c: float):
    d = len(zs)
    aggs = []
    for k, (th, y) in enumerate(zip(thetas, ys)):
        m = y * _margin(th, zs)
        s_neg = F.lit(1.0) / (F.lit(1.0) + F.exp(m))          # sigma(-m)
        curv = s_neg * (F.lit(1.0) - s_neg)                   # sigma(m) * sigma(-m)
        aggs += [F.sum(y * zs[j] * s_neg).alias(f"g{k}_{j}") for j in range(d)]
        aggs += [F.sum(curv * zs[i] * zs[j]).alias(f"h{k}_{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    out = []
    for k, th in enumerate(thetas):
        g = th - c * np.array([row[f"g{k}_{j}"] or 0.0 for j in range(d)])
        h = np.eye(d)
        for i in range(d):
            for j in range(i, d):
                v = c * (row[f"h{k}_{i}_{j}"] or 0.0)
                h[i, j] += v
                if i != j:
                    h[j, i] += v
        out.append((g, h))
    return out


def fit_l2_logistic(df: DataFrame, features: list[str], labels: list[Column], c: float = 1.0,
                    max_iter: int = 100, tol: float = 1e-10) -> list[tuple[list[float], float]]:
    """Fit one binary model per label column (values -1 or +1); returns ``(w, b)`` per label.

    ``df`` should hold only the training rows; it is cached for the iterations.
    """
    zs = [F.col(f).cast("double") for f in features] + [F.lit(1.0)]
    ys = [y.cast("double") for y in labels]
    d = len(zs)
    cached = df.select(*[F.col(f).cast("double").alias(f) for f in features],
                       *[y.alias(f"_y{k}") for k, y in enumerate(ys)]).persist()
    ys = [F.col(f"_y{k}") for k in range(len(ys))]
    try:
        thetas = [np.zeros(d) for _ in ys]
        done = [False] * len(ys)
        objs = _objective(cached, thetas, zs, ys, c)
        for _ in range(max_iter):
            derivs = _derivatives(cached, thetas, zs, ys, c)
            steps = []
            for k, (g, h) in enumerate(derivs):
                step = np.zeros(d) if done[k] else -np.linalg.solve(h, g)
                # Converged once the Newton step is negligible next to the weights.
                if np.linalg.norm(step, np.inf) <= tol * (1.0 + np.linalg.norm(thetas[k], np.inf)):
                    done[k] = True
                    step = np.zeros(d)
                steps.append(step)
            if all(done):
                break
            # Backtracking: halve the step of any task whose objective did not decrease.
            t = [1.0] * len(ys)
            for _ in range(30):
                cand = [th + tk * s for th, tk, s in zip(thetas, t, steps)]
                new = _objective(cached, cand, zs, ys, c)
                worse = [not done[k] and new[k] > objs[k] + 1e-12 * abs(objs[k]) for k in range(len(ys))]
                if not any(worse):
                    break
                t = [tk / 2 if w else tk for tk, w in zip(t, worse)]
            thetas, objs = cand, new
        return [(list(map(float, th[:-1])), float(th[-1])) for th in thetas]
    finally:
        cached.unpersist()
