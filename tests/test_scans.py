"""Jobs that return few leg columns read or shuffle few."""

import os
import re

import pytest
from switchboard.plans import queries as Q


@pytest.fixture(scope="module")
def whole_plans(spark):
    """Plans print their full column lists."""
    name = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(name)
    spark.conf.set(name, 10_000)
    yield
    spark.conf.set(name, before)


def test_service_report_shuffles_few_leg_columns(spark, data_root, whole_plans):
    df = Q.service_monthly_performance(spark, os.path.join(data_root, "sf0.001"))
    packed = re.findall(r"struct\((.*?)\) AS _leg#", df._jdf.queryExecution().executedPlan().toString())
    assert packed
    for leg in packed:
        assert set(re.findall(r"(\w+)#", leg)) == set(Q.SERVICE_REPORT_COLUMNS)
