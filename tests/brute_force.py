"""Reference pandas and NumPy implementations of feature encoding and the linear models, plus synthetic test data."""

import numpy as np
import pandas as pd

from staygauge.columns import NON_FEATURES, RATING, TARGET_ENCODED_COLUMNS


def make_synthetic_listings(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate a processed table with nulls. Ratings depend on amenities, superhost status and one neighbourhood."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            "row_id": np.arange(n_rows) * 3 - 10,
            "id": np.arange(n_rows),
            "city": rng.choice(
                np.array(["Aville", "it's", None], dtype=object), n_rows
            ),
            "neighbourhood_cleansed": rng.choice(
                [f"area {i}" for i in range(40)] + ["area 39"] * 9, n_rows
            ),
            "amenities_count": rng.integers(0, 30, n_rows),
            "host_is_superhost": rng.choice(
                [0, 1, np.nan], n_rows, p=[0.6, 0.35, 0.05]
            ),
            "price": np.round(rng.lognormal(5, 0.5, n_rows)),
            "maximum_nights": 0.1,
            "beds_per_person": np.nan,
        }
    )
    df["log_price"] = np.log1p(df.price)
    signal = df.amenities_count / 40 + 0.4 * (df.host_is_superhost == 1)
    signal -= 0.4 * (df.neighbourhood_cleansed == "area 39")
    df[RATING] = np.round(np.minimum(4.15 + signal + rng.normal(0, 0.1, n_rows), 5), 2)
    return df


def encode(
    train_df: pd.DataFrame, test_df: pd.DataFrame, target_encoded=TARGET_ENCODED_COLUMNS
) -> pd.DataFrame:
    features = {}
    for name in train_df.columns.difference(NON_FEATURES):
        train, test = train_df[name], test_df.get(
            name, pd.Series(np.nan, test_df.index)
        )
        if train.dtype != object:
            median = train.median() if train.notna().any() else 0.0
            imputed = train.fillna(median)
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
            features[f"num__{name}"] = (test.fillna(median) - imputed.mean()) / scale
        elif train.notna().any():
            train, test = (
                values.astype(object).where(values.notna(), train.mode()[0])
                for values in (train, test)
            )
            if name in target_encoded:
                groups = train_df[RATING].groupby(train)
                prior = train_df[RATING].mean()
                weight = 1 / (1 + np.exp(-(groups.size() - 20) / 10))
                features[f"target__{name}"] = test.map(
                    weight * groups.mean() + (1 - weight) * prior
                ).fillna(prior)
            else:
                features |= {
                    f"cat__{name}_{value}": (test == value).astype(float)
                    for value in train.unique()
                }
    return pd.DataFrame(features)


def ridge(
    features: pd.DataFrame, labels: pd.Series, alpha: float = 1.0
) -> tuple[float, pd.Series]:
    centred = features - features.mean()
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(features.shape[1]), centred.T @ labels
    )
    return labels.mean() - features.mean() @ weights, pd.Series(
        weights, features.columns
    )


def elastic_net(
    features: pd.DataFrame, labels: pd.Series, alpha: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Fit an elastic net by proximal gradient descent and return the intercept and weights."""
    centred = (features - features.mean()).to_numpy()
    hessian = centred.T @ centred / len(labels) + alpha * (1 - l1_ratio) * np.eye(
        centred.shape[1]
    )
    label_covariance = centred.T @ labels / len(labels)
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    weights = np.zeros(len(label_covariance))
    for _ in range(40_000):
        updated = weights - step_size * (hessian @ weights - label_covariance)
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * alpha * l1_ratio, 0
        )
    return labels.mean() - features.mean() @ weights, weights


def linear_predictions(
    train_df: pd.DataFrame, test_df: pd.DataFrame, solver=ridge, *penalties: float
) -> np.ndarray:
    intercept, weights = solver(
        encode(train_df, train_df), train_df[RATING], *penalties
    )
    return (intercept + encode(train_df, test_df) @ weights).to_numpy()


def logistic_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, c_value: float = 1.0
) -> np.ndarray:
    train_df = train_df.drop(columns="city")
    x_train, x_test = (
        encode(train_df, df, target_encoded=()).assign(one=1).to_numpy()
        for df in (train_df, test_df)
    )
    penalty = np.diag([1 / c_value] * (x_train.shape[1] - 1) + [0])
    labels = (train_df[RATING] >= 4.8).to_numpy()
    weights = np.zeros(x_train.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probabilities * (1 - probabilities)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - labels) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def make_contiguous_folds(df: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return (train, validation) splits for five contiguous folds of a table sorted by ``row_id``."""
    return [
        (df.drop(index=fold_index), df.loc[fold_index])
        for fold_index in np.array_split(df.index, 5)
    ]
