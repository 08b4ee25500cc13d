"""Segmentation jobs on real tables: laws of the clustering and the sweep."""

import os

import numpy as np
import pytest

from basketlens.operators.rfm import standardize
from basketlens.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rfm_segmentation_laws(spark, base):
    seg = jobs.rfm_segmentation(spark, base)
    pdf = standardize(seg, ["recency", "frequency", "monetary"]).toPandas()
    cols = ["recency_z", "frequency_z", "monetary_z"]
    assert pdf["segment"].nunique() == 4
    means = pdf.groupby("segment")[cols].mean()
    xyz = pdf[cols].to_numpy()
    dist = np.stack([np.linalg.norm(xyz - means.loc[s].to_numpy(), axis=1) for s in means.index], axis=1)
    own = dist[np.arange(len(pdf)), [list(means.index).index(s) for s in pdf["segment"]]]
    assert (own <= dist.min(axis=1) + 1e-9).all()
    # A label is a segment and tiers follow mean monetary value.
    assert pdf.groupby("segment")["segment_label"].nunique().max() == 1
    assert pdf.groupby("segment_label")["segment"].nunique().max() == 1
    by_tier = pdf.groupby("tier")["monetary"].mean().sort_index().to_numpy()
    assert (np.diff(by_tier) <= 0).all()
    names = dict(zip(pdf["tier"], pdf["segment_label"]))
    assert names == {1: "Champions", 2: "Loyal", 3: "At Risk", 4: "Dormant"}


def test_k_sweep_laws(spark, base):
    rows = jobs.kmeans_k_sweep(spark, base).collect()
    n = jobs.rfm_scores(spark, base).count()
    assert [r.k for r in sorted(rows)] == list(range(2, 11))
    for r in rows:
        assert 0 <= r.inertia <= 3 * n
        assert -1 <= r.silhouette <= 1
