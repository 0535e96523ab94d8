"""A mart whose keys don't hold is never published, however often the build is resumed."""

import pytest

from roadmart.plans import quality
from roadmart.plans.mart import MART_TABLES, build_mart


def test_failed_key_check_stops_every_run(spark, small_dir, tmp_path, monkeypatch):
    violation = spark.createDataFrame([("hour", "duplicate key")], "table_name string, problem string")
    with monkeypatch.context() as m:
        m.setattr(quality, "key_violations", lambda tables: violation)
        for _ in range(2):
            with pytest.raises(ValueError, match="key check failed"):
                build_mart(spark, small_dir, root=str(tmp_path), register=False)
    mart = build_mart(spark, small_dir, root=str(tmp_path), register=False)
    assert mart.built == ["mart_fact_table"]
    assert set(mart.tables) == set(MART_TABLES) and mart.tables["fact_table"].count() > 0
