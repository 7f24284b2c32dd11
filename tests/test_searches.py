"""Searches over model parameters."""

from __future__ import annotations

import pytest

from aloft.plans import modeling, training
from tests.test_fold_inputs import rows_with_ids


@pytest.mark.parametrize("undersample", [False, True])
def test_only_training_rows_of_a_search_stay_in_memory(spark, monkeypatch, undersample):
    folds = training.with_fold_parts(rows_with_ids(spark, 300)).cache()
    monkeypatch.setattr(modeling, "build_folds", lambda spark, root: folds)
    inputs = modeling.search_inputs(spark, "/made-up-folder", undersample, 40)
    assert len(inputs) == 5 and all(own.is_cached and not other.is_cached for own, other in inputs.values())
