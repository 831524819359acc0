"""Single-machine reference implementations of the models and metrics, used to verify the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd


def feature_names(df: pd.DataFrame) -> list[str]:
    return sorted(column for column in df if column.startswith("f_"))


def usable(
    data_dir: str, table: str, n_classes: int | None = None, role: str | None = None
) -> pd.DataFrame:
    """Read a table's valid rows, deduplicated and sorted by ``row_id``."""
    df = (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .drop_duplicates("row_id")
        .sort_values("row_id")
    )
    df = df[np.isfinite(df[feature_names(df)].astype(float)).all(axis=1)]
    df = df[df.file_role == role] if role else df
    if n_classes:
        df = df[df.true_class.isin(range(n_classes))].astype({"true_class": int})
    return df.reset_index(drop=True)


def standardised(
    df: pd.DataFrame, reference_df: pd.DataFrame, features=None
) -> np.ndarray:
    features = feature_names(reference_df) if features is None else list(features)
    reference = reference_df[features].to_numpy(float)
    scales = np.where(
        reference.min(axis=0) == reference.max(axis=0), 1, reference.std(axis=0)
    )
    return (df[features].to_numpy(float) - reference.mean(axis=0)) / scales


def fit_linear(
    x: np.ndarray, is_positive, c: float = 1.0, hinge: bool = False
) -> np.ndarray:
    """Fit a linear model with log loss or squared hinge loss. Return the weights followed by the intercept."""
    x = np.c_[x, np.ones(len(x))]
    y = np.asarray(is_positive, float)
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        margin = x @ weights
        if hinge:
            curvature = 2.0 * ((2 * y - 1) * margin < 1)
            residual = curvature * (margin - (2 * y - 1))
        else:
            residual = sigmoid(margin) - y
            curvature = sigmoid(margin) * sigmoid(-margin)
        weights -= np.linalg.solve(
            c * (x.T * curvature) @ x + ridge, c * x.T @ residual + ridge @ weights
        )
    return weights


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def fit_sigmoid(margins, is_positive) -> np.ndarray:
    """Return the Platt scaling slope and intercept that minimise log loss on smoothed labels."""
    x = np.c_[margins, np.ones(len(margins))]
    weights = np.zeros(2)
    smoothed_labels = np.where(
        is_positive,
        (sum(is_positive) + 1) / (sum(is_positive) + 2),
        1 / (len(x) - sum(is_positive) + 2),
    )
    for _ in range(40):
        probs = sigmoid(x @ weights)
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x, x.T @ (probs - smoothed_labels)
        )
    return weights


def predict_linear_probs(
    x: np.ndarray, labels, new: np.ndarray, n_classes: int = 2, **settings
) -> np.ndarray:
    """Return one-vs-rest class probabilities for the ``new`` rows."""
    models = [fit_linear(x, labels == label, **settings) for label in range(n_classes)]
    probs = np.column_stack(
        [sigmoid(new @ weights[:-1] + weights[-1]) for weights in models]
    )
    return probs / probs.sum(axis=1, keepdims=True)


def predict_holdout_probs(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    n_classes: int = 2,
    features=None,
    **settings,
) -> np.ndarray:
    x_train = standardised(train_df, train_df, features)
    x_test = standardised(test_df, train_df, features)
    return predict_linear_probs(
        x_train, train_df.true_class, x_test, n_classes, **settings
    )


def assign_ordered_folds(labels: pd.Series, n_folds: int = 5) -> np.ndarray:
    folds = np.zeros(len(labels), int)
    for label in set(labels):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), n_folds)
        ):
            folds[indices] = fold
    return folds


def compute_mean_cv_metrics(
    df: pd.DataFrame, features, predict=None, **settings
) -> pd.Series:
    """Average binary classification metrics over five unshuffled stratified folds. Defaults to a linear model."""
    x = standardised(df, df, features)
    labels = df.true_class.to_numpy()
    folds = assign_ordered_folds(df.true_class)
    fold_metrics = []
    for test_mask in (folds == fold for fold in range(5)):
        fold_data = x[~test_mask], labels[~test_mask], x[test_mask]
        probs = (
            predict(*fold_data, **settings)
            if predict
            else predict_linear_probs(*fold_data, **settings)[:, 1]
        )
        fold_metrics.append(compute_binary_metrics(labels[test_mask], probs))
    return pd.DataFrame(fold_metrics).mean()


def compute_binary_metrics(labels, scores) -> dict[str, float]:
    is_positive = np.asarray(labels) == 1
    predicted = np.asarray(scores) > 0.5
    true_positives = (is_positive & predicted).sum()
    return {
        "f1": 2 * true_positives / max(is_positive.sum() + predicted.sum(), 1),
        "precision": true_positives / max(predicted.sum(), 1),
        "recall": true_positives / max(is_positive.sum(), 1),
        "accuracy": (is_positive == predicted).mean(),
        "roc_auc": compute_roc_auc(is_positive, scores),
        "average_precision": compute_pr_auc(is_positive, np.asarray(scores)),
    }


def compute_roc_auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    positive_scores = scores[is_positive][:, None]
    negative_scores = scores[~is_positive]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def compute_pr_auc(is_positive: np.ndarray, scores: np.ndarray) -> float:
    labels_by_threshold = [
        is_positive[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall, precision = np.array(
        [
            (0, 1),
            *(
                (labels.sum() / is_positive.sum(), labels.mean())
                for labels in labels_by_threshold
            ),
        ]
    ).T
    return np.diff(recall) @ (precision[1:] + precision[:-1]) / 2


def predict_tree_values(
    x,
    targets,
    weights,
    new,
    depth=50,
    split=0,
    leaf=0,
    gain=0,
    ridge=0,
    limit=np.inf,
    choose=None,
):
    """Return leaf values for the ``new`` rows from a tree that evaluates every split of the features ``choose`` returns."""

    def leaf_value(target, weight):
        return np.clip(target / (weight + ridge), -limit, limit)

    def node_score(target, weight):
        return (
            2 * target * leaf_value(target, weight)
            - (weight + ridge) * leaf_value(target, weight) ** 2
        )

    def grow_node(train_idx: np.ndarray, test_idx: np.ndarray, level: int) -> None:
        target = targets[train_idx].sum()
        weight = weights[train_idx].sum()
        best_split = (max(gain, 1e-6), None, None)
        for feature in (
            (choose() if choose else range(x.shape[1]))
            if weight >= split and level < depth
            else []
        ):
            order = train_idx[x[train_idx, feature].argsort()]
            values = x[order, feature]
            left_target = targets[order].cumsum()[:-1]
            left_weight = weights[order].cumsum()[:-1]
            gains = (
                node_score(left_target, left_weight)
                + node_score(target - left_target, weight - left_weight)
                - node_score(target, weight)
            )
            gains[
                (values[1:] == values[:-1])
                | (np.minimum(left_weight, weight - left_weight) < leaf)
            ] = -1
            if gains.max(initial=-1) > best_split[0]:
                best_split = gains.max(), feature, values[gains.argmax() :][:2].mean()
        _, feature, threshold = best_split
        predictions[test_idx] = leaf_value(target, weight)
        if feature is not None:
            grow_node(
                train_idx[x[train_idx, feature] <= threshold],
                test_idx[new[test_idx, feature] <= threshold],
                level + 1,
            )
            grow_node(
                train_idx[x[train_idx, feature] > threshold],
                test_idx[new[test_idx, feature] > threshold],
                level + 1,
            )

    predictions = np.zeros(len(new))
    grow_node(np.arange(len(x)), np.arange(len(new)), 0)
    return predictions


def forest_probs(
    x,
    labels,
    new,
    n_estimators=200,
    max_features=None,
    max_depth=50,
    min_samples_split=50,
    min_samples_leaf=10,
) -> np.ndarray:
    """Return class 1 probabilities from a random forest with exact splits."""
    rng = np.random.default_rng(0)
    n_features = x.shape[1]
    n_split_features = max(
        1,
        int(np.sqrt(n_features) if max_features is None else max_features * n_features),
    )
    tree_params = {
        "depth": max_depth,
        "split": max(2, min_samples_split),
        "leaf": min_samples_leaf,
    }
    tree_params["choose"] = lambda: rng.permutation(n_features)[:n_split_features]
    bootstrap_samples = rng.integers(len(x), size=(n_estimators, len(x)))
    return np.mean(
        [
            predict_tree_values(
                x[rows], labels[rows], np.ones(len(x)), new, **tree_params
            )
            for rows in bootstrap_samples
        ],
        axis=0,
    )


def boosting_probs(
    x,
    y,
    new,
    n_estimators,
    max_depth=3,
    gamma=0,
    min_child_weight=1,
    max_delta_step=0,
    subsample=1,
    base_score=0.5,
) -> np.ndarray:
    """Return class 1 probabilities from second-order gradient boosting with exact splits and a learning rate of 0.1."""
    rng = np.random.default_rng(0)
    x_all = np.vstack([x, new])
    tree_params = {
        "depth": max_depth,
        "leaf": min_child_weight,
        "gain": gamma,
        "limit": max_delta_step or np.inf,
    }
    margins = np.full(len(x_all), np.log(base_score / (1 - base_score)))
    for _ in range(n_estimators):
        rows = np.flatnonzero(rng.random(len(x)) < subsample)
        probs = sigmoid(margins[rows])
        margins += 0.1 * predict_tree_values(
            x[rows], y[rows] - probs, probs * (1 - probs), x_all, ridge=1, **tree_params
        )
    return sigmoid(margins[len(x) :])


def decision_tree_probs(x, labels, new, depth: int, leaf: int) -> np.ndarray:
    return predict_tree_values(x, labels, np.ones(len(x)), new, depth=depth, leaf=leaf)


def kernel_machine_probs(
    x, labels, new, landmarks: np.ndarray | None = None, c: float = 1e5
) -> np.ndarray:
    """Score with a Nystroem RBF SVM on ``landmarks`` (random rows by default). Scores above 0.5 indicate class 1."""
    if landmarks is None:
        landmarks = np.random.default_rng(0).permutation(x)[: int(2 * np.sqrt(len(x)))]

    def rbf_kernel(points: np.ndarray) -> np.ndarray:
        return np.exp(-((points[:, None] - landmarks) ** 2).mean(axis=2))

    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-10] / np.sqrt(
        eigenvalues[eigenvalues > 1e-10]
    )
    weights = fit_linear(rbf_kernel(x) @ whitening, labels, c, hinge=True)
    return sigmoid(
        np.clip(rbf_kernel(new) @ whitening @ weights[:-1] + weights[-1], -30, 30)
    )
