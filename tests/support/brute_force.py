"""Pure-Python reference implementations for job results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq

from tests.support.shops import CARTED, VIEWED

_NULL_PROPERTIES = dict.fromkeys(
    ["product_id", "product_ids", "product_type", "section"]
)


@cache
def load_events(data_dir):
    """Load the typed event feed, flattening ``properties`` into top-level attributes."""
    rows = pq.read_table(f"{data_dir}/shop_events.parquet").to_pylist()
    return [
        SimpleNamespace(**row, **(row["properties"] or _NULL_PROPERTIES))
        for row in rows
    ]


@cache
def load_paths(data_dir):
    """Return all browsing paths, each as an ordered list of events."""
    valid_events = [
        row
        for row in load_events(data_dir)
        if row.section is not None and row.received_at
    ]
    paths, open_paths = [], defaultdict(list)
    for row in sorted(valid_events, key=lambda row: (row.received_at, row.seq)):
        if row.event in (VIEWED, CARTED):
            open_paths[row.anonymous_id].append(row)
        if row.event != VIEWED and row.anonymous_id in open_paths:
            paths.append(open_paths.pop(row.anonymous_id))
    return paths + list(open_paths.values())


def edge_weights(data_dir):
    """Count product-to-product transitions within paths, excluding self-loops."""
    transitions = (
        (event.product_id, next_event.product_id)
        for path in load_paths(data_dir)
        for event, next_event in pairwise(path)
    )
    return Counter(edge for edge in transitions if all(edge) and edge[0] != edge[1])


def collect_sets_by_key(data_dir, event_name, key_col, value_col):
    """Collect the distinct non-empty values per non-empty key for ``event_name`` events."""
    values_by_key = defaultdict(set)
    for row in load_events(data_dir):
        if (
            row.event == event_name
            and getattr(row, key_col)
            and getattr(row, value_col)
        ):
            values_by_key[getattr(row, key_col)].add(getattr(row, value_col))
    return values_by_key


def area_under_curve(labels, scores):
    """Compute ROC AUC, the probability that a random positive scores above a random negative."""
    labels = pd.Series(list(labels), dtype=bool)
    ranks = pd.Series(list(scores)).rank()
    n_positives = labels.sum()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )
