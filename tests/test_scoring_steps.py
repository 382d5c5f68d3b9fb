"""Test that final model training and score explanation avoid redundant computation."""

import math
import threading

import numpy as np
import pytest
from riskloom.plans.modelling.reasons import score_reasons
from tests.support import get_physical_plan


def test_score_reasons_ranks_once_without_sorting_feature_structs(
    spark, awkward, tmp_path
):
    plan = get_physical_plan(score_reasons(spark, awkward, str(tmp_path)))
    assert "sort_array" not in plan
    assert plan.count(") ArrowEvalPython") == 1
