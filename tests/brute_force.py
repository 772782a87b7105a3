"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from binatlas.plans.community_sql import TAXON_PROFILE_SQL
from tests.helpers import run_sql


def build_abundance_matrix(data_dir: str, rank: str) -> pd.DataFrame:
    """Return the sample-by-taxon abundance matrix, including the unnamed taxon."""
    profile = run_sql(
        f"FROM ({TAXON_PROFILE_SQL}) WHERE taxon_rank = '{rank}'", data_dir
    )
    return (
        profile.to_pandas()
        .pivot(index="sample_id", columns="taxon", values="share")
        .fillna(0)
    )


def build_hellinger_matrix(data_dir: str, rank: str) -> pd.DataFrame:
    abundances = build_abundance_matrix(data_dir, rank).drop(
        columns="", errors="ignore"
    )
    return np.sqrt(abundances[abundances.any(axis=1)])


def registry(data_dir: str, sample_ids: pd.Index) -> pd.DataFrame:
    sample_registry = pd.read_parquet(f"{data_dir}/sample_registry.parquet")
    return sample_registry.set_index("sample_id").reindex(sample_ids)


def arms(data_dir: str, group_col: str):
    """Yield `(group, treated, control)` abundances for groups with at least two samples per arm."""
    abundances = build_abundance_matrix(data_dir, "Genus")
    for group, samples in registry(data_dir, abundances.index).groupby(group_col):
        by_arm = [
            abundances.loc[samples.index[samples.arm == arm]]
            for arm in ("treated", "control")
        ]
        if min(map(len, by_arm)) >= 2:
            yield group, *by_arm


def exact_pagerank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = pd.DataFrame(0.0, nodes, nodes)
    for a, b, weight in edges:
        weights.at[a, b] = weights.at[b, a] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum()
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return list(zip(nodes, (weights > 0).sum().tolist(), ranks.tolist()))


def greedy_selection(assignments: list[tuple], scores: dict[str, float]) -> list[tuple]:
    """Return `(bin, score, is_kept, displaced_by)` rows for the `(contig, bin)` assignments."""
    contigs = {bin_id: set() for _, bin_id in assignments if bin_id in scores}
    for contig, bin_id in assignments:
        contigs.get(bin_id, set()).add(contig)
    selected, rows = [], []
    for bin_id in sorted(contigs, key=lambda bin_id: (-scores[bin_id], bin_id)):
        displaced_by = next(
            (other for other in selected if contigs[other] & contigs[bin_id]), None
        )
        rows.append((bin_id, scores[bin_id], displaced_by is None, displaced_by))
        if displaced_by is None:
            selected.append(bin_id)
    return rows


def mann_whitney(treated: np.ndarray, control: np.ndarray) -> tuple[float, float]:
    u = float(
        (treated[:, None] > control).sum() + (treated[:, None] == control).sum() / 2
    )
    ranks = pd.Series(np.concatenate([treated, control])).rank()
    n_pairs = len(treated) * len(control)
    variance = n_pairs / len(ranks) * ranks.var()
    return u, (
        math.erfc(abs(u - n_pairs / 2) / math.sqrt(2 * variance)) if variance else 1.0
    )


def benjamini_hochberg(p_values: list[float]) -> list[float]:
    ranked = list(enumerate(sorted(p_values), 1))
    return [
        min(q * len(ranked) / rank for rank, q in ranked if q >= p) for p in p_values
    ]


def permutation_test(treated: np.ndarray, control: np.ndarray) -> tuple[float, float]:
    """Return R squared and its p-value over all label permutations, sampling if more than 5,000."""
    samples = np.vstack([treated, control])
    n_samples = len(samples)
    rng = np.random.default_rng(0)
    sq_distances = (np.abs(samples[:, None] - samples).sum(axis=2) / 2) ** 2

    def compute_r_squared(treated_indices) -> float:
        mask = np.zeros(n_samples)
        mask[list(treated_indices)] = 1
        ss_within = sum(
            arm @ sq_distances @ arm / arm.sum() for arm in (mask, 1 - mask)
        )
        return float(1 - ss_within / (sq_distances.sum() / n_samples))

    splits = combinations(range(n_samples), len(treated))
    if math.comb(n_samples, len(treated)) > 5000:
        splits = (rng.permutation(n_samples)[: len(treated)] for _ in range(5000))
    observed = compute_r_squared(range(len(treated)))
    return observed, float(
        np.mean([compute_r_squared(split) >= observed - 1e-9 for split in splits])
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def kmeans_cost(points: np.ndarray, n_clusters: int, seed: int) -> float:
    """Return the cost of one k-means run to convergence with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < n_clusters:
        min_distances = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    cost = math.inf
    while (distances := squared_distances(points, centroids)).min(axis=1).sum() < cost:
        cost, labels = distances.min(axis=1).sum(), distances.argmin(axis=1)
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return cost
