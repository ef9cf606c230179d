"""Physical plan checks for the highest-volume queries."""

import re

import pytest

from recordferry.plans.records import queries
from recordferry.sources.inputs import read_table
from tests.support import get_physical_plan


def test_routing_prunes_field_pairs_and_pushes_down_version_filter(spark, data_dir):
    plan = get_physical_plan(queries.record_route(spark, data_dir))
    assert "field_pairs" not in plan
    assert "EqualTo(version_number,242)" in plan
