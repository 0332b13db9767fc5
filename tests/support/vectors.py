"""Brute-force nearest neighbour search."""

import math

import numpy as np

from tests.support.tables import read_dataset


def read_valid_vector_rows(data_dir, name):
    """Read the rows whose embedding has exactly 64 finite values, sorted by ascending id."""
    rows = sorted(
        read_dataset(data_dir, name), key=lambda row: next(iter(row.values()))
    )
    return [
        row
        for row in rows
        if len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]


def candidates(data_dir):
    return [
        row
        for row in read_valid_vector_rows(data_dir, "passages")
        if row["text"] is not None
    ]


def matrix(rows):
    return np.array([row["embedding"] for row in rows]).reshape(-1, 64)


def pairwise_squared_distances(queries, items):
    return np.array(
        [np.square(items - query).sum(axis=1) for query in queries]
    ).reshape(len(queries), len(items))


def nearest(distances, k=4):
    return np.argsort(distances, kind="stable")[:k]
