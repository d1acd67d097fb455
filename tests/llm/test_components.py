"""Rows that a join needs must survive the filter before it, and few others."""

import pytest

from armscope.llm import components
from armscope.llm.components import may_match


@pytest.mark.parametrize("most_bitmaps", [1, 4096])
def test_listed_rows_stay_and_most_others_go(spark, monkeypatch, most_bitmaps):
    monkeypatch.setattr(components, "MAX_BITMAPS", most_bitmaps)
    table = spark.range(-50_000, 50_000).selectExpr("cast(id as int) a", "id % 7 b", "string(id) text")
    listed = spark.range(-50_000, 50_000, 10).selectExpr("id a", "id % 7 b").union(spark.createDataFrame([(None, 1)], "a long, b long"))
    for keys in (["a"], ["a", "b"]):
        left = may_match(table, listed, *keys)
        assert left.columns == table.columns
        assert left.join(listed, keys, "left_semi").count() == 10_000
        assert left.count() < (40_000 if most_bitmaps == 1 else 20_000)
    assert may_match(table, listed.limit(0), "a").count() == 0
