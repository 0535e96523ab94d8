"""Keys and stored report counts that carry over from one mart to the next."""

import pytest
from roadmart.plans.mart import build_mart
from roadmart.plans.stored_reports import report_counts, stored_counts, updated_counts

DELIVERY = "2017collisions.csv"


@pytest.fixture(scope="module")
def marts(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("marts"))
    before = build_mart(spark, small_dir, root=root, register=False, delivery=DELIVERY)
    return before, build_mart(spark, small_dir, root=root, register=False, delivery=DELIVERY, onto=before)


def _counts(df):
    return {(r.report, tuple(r.group_values)): r.n for r in df.collect()}


def test_updated_reports_equal_those_over_all_facts(marts, tmp_path):
    before, after = marts
    first, second = stored_counts(before, str(tmp_path)), stored_counts(after, str(tmp_path), before)
    assert _counts(first) == _counts(report_counts(before.tables)) != _counts(second)
    assert _counts(second) == _counts(report_counts(after.tables))
    assert stored_counts(after, str(tmp_path), before).inputFiles() == second.inputFiles()
    # Taking the delivery back leads to the first counts again, without rows that have fallen to 0.
    assert _counts(updated_counts(second, after.tables, before.tables, str(tmp_path / "back"))) == _counts(first)
