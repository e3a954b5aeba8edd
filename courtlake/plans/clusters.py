"""Shot hot spots: k-means over each player's shot locations.

Shots are first reduced by Spark to (player, location, count) with partial aggregation, so a
prolific shooter costs as many points as distinct spots he shot from, not as many shots; the
court grid bounds that number (a few hundred thousand spots at most, a few hundred in
practice), whatever the data size.  Each player's weighted points are then clustered in one
task of a grouped ``applyInPandas``: Lloyd iterations starting from the player's k most-used
spots, ties going to the lower cluster number.  Players are spread over all tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside executors' Python workers; they are shipped with the
# plan by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTER_SCHEMA = "player_id string, cluster int, center_x double, center_y double, shots bigint"


def location_weights(shots: DataFrame) -> DataFrame:
    """(player_id, x, y, w): shots per player per location."""
    return shots.groupBy("player_id", F.col("LOC_X").cast("double").alias("x"),
                         F.col("LOC_Y").cast("double").alias("y")).agg(F.count(F.lit(1)).alias("w"))


def weighted_kmeans(x: np.ndarray, y: np.ndarray, w: np.ndarray, k: int,
                    tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's algorithm on weighted 2-D points until the centres settle; returns (centres, labels).

    It ends at the latest when an assignment comes back, which rounding could otherwise repeat for ever.
    """
    order = np.lexsort((y, x, -w))
    centres = np.column_stack([x[order[:k]], y[order[:k]]])
    pts = np.column_stack([x, y])
    seen = set()
    while True:
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        labels = d.argmin(axis=1)
        if labels.tobytes() in seen:
            break
        seen.add(labels.tobytes())
        new = centres.copy()
        for c in range(len(centres)):
            m = labels == c
            if m.any():
                new[c] = (pts[m] * w[m, None]).sum(0) / w[m].sum()
        shift = np.abs(new - centres).max() if len(centres) else 0.0
        centres = new
        if shift <= tol:
            break
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    return centres, d.argmin(axis=1)


def _cluster_player(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, w = pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["w"].to_numpy().astype(float)
        centres, labels = weighted_kmeans(x, y, w, k)
        shots = np.bincount(labels, weights=w, minlength=len(centres)).astype("int64")
        return pd.DataFrame({"player_id": pdf["player_id"].iloc[0],
                             "cluster": np.arange(1, len(centres) + 1, dtype="int32"),
                             "center_x": centres[:, 0], "center_y": centres[:, 1], "shots": shots})
    return run


def shot_clusters(shots: DataFrame, k: int = 5) -> DataFrame:
    """Per player: cluster number, centre and shot count of each of up to k hot spots."""
    return location_weights(shots).groupBy("player_id").applyInPandas(_cluster_player(k), CLUSTER_SCHEMA)
