"""Tests that compare regression trees with an exhaustive search over valid split thresholds."""

from __future__ import annotations

import numpy as np
import pytest

from residuum.operators.trees import RegressionTree, fit_tree
from residuum.plans.models import CANDIDATE_FEATURES, error_segment_tree
from residuum.sources.saved import load_model
from tests.support import run_reference_query, create_df, collect_rows


def split_gain(errors, left_mask):
    means = errors.groupby(left_mask).transform("mean")
    return ((means - errors.mean()) ** 2).sum()


def test_fit_tree_recovers_interaction_and_does_not_split_pure_nodes(spark):
    rows = [(a, b, 7.0, 4.0 * (a > 6 and b > 2)) for a in range(8) for b in range(8)]
    df = create_df(
        spark, [*rows, (None, 1, 7.0, 99.0)], "a int, b int, flat double, y double"
    )
    tree = fit_tree(df, ["flat", "a", "b"], "y")
    assert tree.splits == {1: ("a", 6), 3: ("b", 2)}
    assert set(collect_rows(df.select("y", tree.prediction()))) == {
        (0, 0),
        (4, 4),
        (99, None),
    }


def test_every_node_has_optimal_split_and_correct_statistics(spark, odd_dir, tmp_path):
    homes = run_reference_query(odd_dir, "exploration_splits")
    train_homes = homes[homes.split == "train"]
    percentiles = train_homes[list(CANDIDATE_FEATURES)].quantile(
        np.arange(1, 100) / 100
    )
    nodes = sorted(error_segment_tree(spark, odd_dir, str(tmp_path)).collect())
    rows_by_node = {1: homes}
    thresholds = percentiles.to_numpy().T[..., None]
    for node in nodes:
        rows = rows_by_node.pop(node.node)
        train, validation = (
            rows[rows.split == split] for split in ("train", "validate")
        )
        assert len(train) >= len(train_homes) / 100
        assert node[3:6] == pytest.approx(
            (len(train), train.logerror.mean(), len(validation))
        )
        assert node.mean_validate == (
            pytest.approx(validation.logerror.mean()) if node[5] else None
        )

        candidate_masks = train[percentiles.columns].to_numpy().T[:, None] <= thresholds
        unique_masks = np.unique(candidate_masks.reshape(-1, len(train)), axis=0)
        valid_masks = [
            m
            for m in unique_masks
            if min(m.sum(), (~m).sum()) >= len(train_homes) / 100
        ]
        if node.feature:
            left_mask = rows[node.feature] <= node.threshold
            best_gain = max(
                (split_gain(train.logerror, mask) for mask in valid_masks), default=0
            )
            assert split_gain(train.logerror, left_mask) >= best_gain * (1 - 1e-9)
            rows_by_node |= {
                2 * node.node: rows[left_mask],
                2 * node.node + 1: rows[~left_mask],
            }
        else:
            assert node.node > 15 or not valid_masks
    assert not rows_by_node and 15 < nodes[-1].node < 32
    saved_tree = load_model(spark, f"{tmp_path}/tree", RegressionTree)
    assert saved_tree.means == pytest.approx(
        {node.node: node.mean_train for node in nodes}
    )
