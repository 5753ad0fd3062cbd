"""Brute-force metrics for evaluating approximate algorithms and trained models."""

import numpy as np
import pandas as pd


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    u_statistic = scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / n_positive / n_negative


def build_tag_matrix(user_tags: pd.DataFrame) -> pd.DataFrame:
    """Pivot tag weights into a matrix with one row per user and one column per tag."""
    return user_tags.pivot(index="user_id", columns="tag", values="weight").fillna(0)


def build_jaccard_matrix(user_tags: pd.DataFrame, min_tags: int) -> pd.DataFrame:
    """Return pairwise Jaccard similarities for users with at least ``min_tags`` tags.

    The diagonal is set to zero to exclude self-matches.
    """
    has_tag = build_tag_matrix(user_tags).gt(0)
    has_tag = has_tag[has_tag.sum(axis=1) >= min_tags]
    values = has_tag.to_numpy(dtype=np.float32)
    intersection = (values @ values.T).astype(np.float64)
    sizes = values.sum(axis=1)
    similarity = intersection / (sizes[:, None] + sizes[None, :] - intersection)
    np.fill_diagonal(similarity, 0)
    return pd.DataFrame(similarity, index=has_tag.index, columns=has_tag.index)


def evaluate_clustering(
    user_tags: pd.DataFrame, segments: pd.Series
) -> tuple[float, float]:
    """Return the fraction of users assigned to their nearest centroid, and the relative inertia.

    Relative inertia is the within-cluster sum of squares divided by the total sum of squares.
    """
    matrix = build_tag_matrix(user_tags)
    vectors = matrix.to_numpy() / np.linalg.norm(
        matrix.to_numpy(), axis=1, keepdims=True
    )
    segment_ids, labels = np.unique(
        segments[matrix.index].to_numpy(), return_inverse=True
    )
    centroids = np.stack(
        [vectors[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    sq_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    sq_errors = sq_distances[np.arange(len(labels)), labels]
    total_ss = ((vectors - vectors.mean(axis=0)) ** 2).sum()
    return (
        sq_errors <= sq_distances.min(axis=1) + 1e-12
    ).mean(), sq_errors.sum() / total_ss
