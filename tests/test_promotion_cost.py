"""Tests that retraining for a release merges the reviewed labels once and reuses the result."""

import pytest

from labelwright.plans import mappers
from tests.support import get_final_plan


def test_both_training_runs_read_materialized_labels(spark, data_root, monkeypatch):
    plans = []

    def capture_plan_and_abort(labels_df, *_):
        plans.append(get_final_plan(labels_df))
        raise InterruptedError

    monkeypatch.setattr(mappers, "train_mapper", capture_plan_and_abort)
    with pytest.raises(InterruptedError):
        mappers.promote_better_models(spark, str(data_root / "sf0.001"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
