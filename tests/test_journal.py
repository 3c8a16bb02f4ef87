"""Test that running totals scale their task count with ledger size without changing results."""

import pytest

from duebook.registry import QUERIES
from tests.support import (
    assert_matches_reference_query,
    override_conf_for_task_count,
    get_max_tasks_per_stage,
)


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize(
    "name", ["running_balance", "oldest_first_allocation", "monetary_unit_sample"]
)
def test_running_total_parallelism_scales_with_ledger_size(spark, messy_book, name):
    def run_and_verify():
        assert_matches_reference_query(
            QUERIES[name](spark, messy_book), name, messy_book
        )

    with override_conf_for_task_count(spark, messy_book, 16):
        assert get_max_tasks_per_stage(spark, run_and_verify) >= 16
