"""Single-machine reference implementations of the jobs, written for clarity and sharing no logic with the library."""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from quadrel.sources.tables import TITLE_ATTRIBUTES

OPEN_END_DATE = datetime(9999, 12, 31)
FIELDS = {"show_id": "string", **TITLE_ATTRIBUTES}


class DeliveryRejected(Exception):
    """Raised when an invalid record causes the entire delivery to be rejected."""


def md5_key(text: str) -> str:
    return str(uuid.UUID(hashlib.md5(text.encode()).hexdigest()))


def is_held_out(key: int, fraction: float) -> bool:
    return int(hashlib.md5(f"42_{key}".encode()).hexdigest()[:8], 16) / 2**32 < fraction


def typed_csv_row(row: dict) -> tuple:
    def cast_value(text, data_type):
        if not text or data_type == "string":
            return text or None
        if data_type == "timestamp_ntz":
            return _parse_date(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
        if not re.fullmatch("-?[0-9]{1,9}", text):
            raise DeliveryRejected
        return int(text)

    return tuple(
        cast_value(row.get(name), data_type) for name, data_type in FIELDS.items()
    )


def typed_document(row: dict) -> tuple:
    def cast_value(value, data_type):
        if value is None:
            return None
        if data_type == "int":
            if type(value) is not int or not -(2**31) <= value < 2**31:
                raise DeliveryRejected
            return value
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
        return (
            text
            if data_type == "string"
            else _parse_date(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%d/%m/%y")
        )

    try:
        record = json.loads(row["doc"])
    except ValueError as error:
        raise DeliveryRejected from error
    if not isinstance(record, dict):
        raise DeliveryRejected
    return tuple(
        cast_value(record.get(name), data_type) for name, data_type in FIELDS.items()
    )


def get_accepted_deliveries(rows: list[dict], parse_row) -> list[tuple]:
    """Return (delivery time, platform, attributes by show_id) for each accepted delivery, oldest first."""
    deliveries, accepted = defaultdict(list), []
    for row in rows:
        deliveries[row["delivered_at"], row["platform"]].append(row)
    for (delivered_at, platform), delivery_rows in sorted(deliveries.items()):
        try:
            records = {
                record
                for record in map(parse_row, delivery_rows)
                if record[0] is not None
            }
        except DeliveryRejected:
            continue
        titles = {record[0]: record[1:] for record in records}
        if len(titles) == len(records):
            accepted.append((delivered_at, platform, titles))
    return accepted


def stage_tables(deliveries: list[tuple]) -> list[tuple]:
    latest_by_platform = {
        platform: (delivered_at, titles)
        for delivered_at, platform, titles in deliveries
    }
    return [
        (platform, show_id, md5_key(show_id), *attributes, delivered_at)
        for platform, (delivered_at, titles) in latest_by_platform.items()
        for show_id, attributes in titles.items()
    ]


def merge(
    history: list[tuple], staged: dict[tuple, tuple], load_ts: datetime
) -> list[tuple]:
    """Merge attributes keyed by (stage key, platform) into fact rows as SCD Type 2. New rows have a null fact key."""
    current_rows = {row[1:-3] for row in history if row[-1] == OPEN_END_DATE}
    changed = {
        key: attributes
        for key, attributes in staged.items()
        if key + attributes not in current_rows
    }
    existing = [
        (
            (*row[:-1], load_ts)
            if row[-1] == OPEN_END_DATE and row[1:3] in changed
            else row
        )
        for row in history
    ]
    return existing + [
        (None, *key, *attributes, load_ts, load_ts, OPEN_END_DATE)
        for key, attributes in changed.items()
    ]


def merge_staged_titles_next_day(
    title_history: list[dict], stage_titles: list[dict]
) -> list[tuple]:
    """Merge all staged titles, effective one day after the latest load in either table."""
    history = [tuple(row.values()) for row in title_history]
    staged = [tuple(row.values()) for row in stage_titles]
    latest_load_ts = max(
        [row[-1] for row in staged] + [row[-2] for row in history], default=datetime.min
    )
    return merge(
        history,
        {row[:2]: row[3:-1] for row in staged},
        latest_load_ts + timedelta(days=1),
    )


def replay_deliveries(history: list[tuple], deliveries: list[tuple]) -> list[tuple]:
    """Merge deliveries in chronological order, skipping any at or before their platform's latest load."""
    for delivered_at, platform, titles in sorted(
        deliveries, key=lambda delivery: delivery[0]
    ):
        if all(row[-2] < delivered_at for row in history if row[2] == platform):
            history = merge(
                history,
                {(md5_key(show_id), platform): row for show_id, row in titles.items()},
                delivered_at,
            )
    return history


def chunks(text: str, size: int = 1000, overlap: int = 200) -> list[str]:
    emitted, buffer = [], []
    for line in filter(None, text.split("\n")):
        if buffer and len("\n".join([*buffer, line])) > size:
            emitted.append("\n".join(buffer))
            while buffer and (
                len("\n".join(buffer)) > overlap
                or len("\n".join([*buffer, line])) > size
            ):
                buffer.pop(0)
        buffer.append(line)
    return [chunk.strip() for chunk in [*emitted, "\n".join(buffer)] if chunk.strip()]


def compute_character_frequencies(text: str) -> list[float]:
    buckets = [ord(character) % 64 for character in text]
    return [
        float(np.float32(buckets.count(bucket) / max(len(text), 1)))
        for bucket in range(64)
    ]


def index_transcripts(transcripts: list[dict]) -> list[tuple]:
    return [
        (row["patient_id"], chunk_index, chunk, compute_character_frequencies(chunk))
        for row in transcripts
        for chunk_index, chunk in enumerate(chunks(row["transcript"]))
    ]


def fit_logit(
    x: np.ndarray, y: np.ndarray, weights=1.0, penalty: float = 0.0, steps: int = 22
) -> tuple:
    """Fit a logit model by Newton's method. Return coefficients (intercept first), standard errors and deviance."""
    x = np.column_stack([np.ones(len(y)), x]).astype(float)
    ridge = penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    coefficients = np.zeros(x.shape[1])
    for _ in range(steps):
        probabilities = np.exp(-np.logaddexp(0, -x @ coefficients))
        hessian = (x.T * (weights * probabilities * (1 - probabilities))) @ x + ridge
        coefficients += np.linalg.solve(
            hessian, x.T @ (weights * (y - probabilities)) - ridge @ coefficients
        )
    deviance = 2 * np.logaddexp(0, (1 - 2 * y) * (x @ coefficients)).sum()
    return coefficients, np.sqrt(np.diag(np.linalg.inv(hessian))), deviance


def run_backward_elimination(
    features: pd.DataFrame, y: np.ndarray
) -> tuple[dict, dict]:
    """Return the iteration in which each eliminated feature was dropped (0 if collinear) and the final coefficients."""
    selected, drop_iterations = [], {}
    for name in features:
        if (
            np.linalg.matrix_rank(
                np.column_stack([np.ones(len(y)), features[[*selected, name]]])
            )
            == len(selected) + 2
        ):
            selected.append(name)
        else:
            drop_iterations[name] = 0
    for iteration in range(1, len(selected) + 2):
        coefficients, std_errors, _ = fit_logit(features[selected].to_numpy(), y)
        insignificant = [
            name
            for name, z in zip(selected, (coefficients / std_errors)[1:])
            if abs(z) < 1.959963984540054
        ]
        if not insignificant:
            break
        drop_iterations |= dict.fromkeys(insignificant, iteration)
        selected = [name for name in selected if name not in insignificant]
    return drop_iterations, dict(zip(["intercept", *selected], coefficients.tolist()))


def compute_vif(x: np.ndarray, column: int) -> float | None:
    target = x[:, column]
    predictors = np.delete(x, column, axis=1)
    residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
    return (
        float(target @ target / (residual @ residual))
        if residual @ residual > 1e-15 * (target @ target)
        else None
    )


def compute_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def encode_doctor_features(doctors: list[dict]) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the doctor rows without nulls, indexed by id, and their standardised, one-hot encoded feature matrix."""
    complete_df = (
        pd.DataFrame([row for row in doctors if None not in row.values()])
        .set_index("doctor_id")
        .sort_index()
    )
    numeric_df = complete_df.select_dtypes("number")
    scaled_df = ((numeric_df - numeric_df.mean()) / numeric_df.std(ddof=0)).fillna(0)
    return complete_df, np.column_stack(
        [scaled_df, pd.get_dummies(complete_df.select_dtypes("object"), dtype=float)]
    )


def compute_silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_masks = {cluster: labels == cluster for cluster in set(labels)}
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_peers = cluster_masks[label].sum() - 1
        intra_dist = distances[cluster_masks[label]].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[mask].mean()
            for cluster, mask in cluster_masks.items()
            if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def compute_min_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    costs = []
    for seed in range(n_runs):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(50):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def _parse_date(text: str, pattern: str, date_format: str) -> datetime | None:
    try:
        return (
            datetime.strptime(text, date_format)
            if re.fullmatch(pattern, text)
            else None
        )
    except ValueError:
        return None
