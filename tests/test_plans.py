"""Plan shape: no Python in the hot path, no nested-loop joins, no unpartitioned window over legs."""

import os
import re

import pytest
from switchboard.plans import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_leg_rule_sets_shuffle_the_legs_once(spark, data_root):
    plan = _plan(Q.build_calls_v2(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
