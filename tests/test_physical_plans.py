"""Check physical plan properties that query results on small tables would not reveal."""

import re
from datetime import date

import pytest

from tests.support import get_physical_plan
from tillhouse.operators.ranges import number_selected_rows
from tillhouse.queries import QUERIES
from tillhouse.schemas import SALES_VALID
from tillhouse.sources.snapshot import read_staged, restore


@pytest.fixture
def plan_of(spark, snapshots):
    return lambda name: get_physical_plan(QUERIES[name](spark, snapshots["sf0.001"]))


@pytest.mark.parametrize(
    "name", ["check_required_fields", "check_value_ranges", "landing_header_check"]
)
def test_row_level_checks_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_invoice_date_is_parsed_once(plan_of):
    assert len(re.findall(r"RLIKE\(invoice_date", plan_of("check_value_ranges"))) == 1


def test_row_selection_and_numbering_share_one_shuffle(spark, snapshots):
    staged_df = read_staged(spark, snapshots["sf0.001"])
    plan = get_physical_plan(
        number_selected_rows(
            staged_df, staged_df.filter("quantity > 1"), "load_seq", "id", min_rows=10
        )
    )
    assert plan.count("Exchange shufflepartitionidpassthrough") == 2
    # The only other shuffle aggregates the row count of each range.
    assert plan.count("Exchange hashpartitioning") == 1


def test_reading_selected_months_prunes_partitions(warehouse, snapshots):
    restore(warehouse, snapshots["awkward"], SALES_VALID)
    january_df = warehouse.read(SALES_VALID, [date(2024, 1, 1)])
    assert re.search(
        r"PartitionFilters: \[[^\]]*sale_month[^\]]*2024-01-01",
        get_physical_plan(january_df),
    )
