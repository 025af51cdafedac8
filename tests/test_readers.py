"""Reader options reach Spark for every format."""

from __future__ import annotations

from lakeload.sources.readers import read_by_format


def test_options_pass_through(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/p/day=1")
    spark.range(2).selectExpr("id", "'x' AS city").write.parquet(f"{scratch}/p/day=2")
    merged = read_by_format(spark, f"{scratch}/p", "Parquet", options={"mergeSchema": "true"})
    assert set(merged.columns) == {"id", "city", "day"} and merged.where("city = 'x'").count() == 2

    # Text made up for the test: single quotes parse only when asked for, and ';' separates fields.
    spark.createDataFrame([("{'a': 1}",)], "value string").write.text(f"{scratch}/j")
    assert read_by_format(spark, f"{scratch}/j", "json", options={"allowSingleQuotes": "false"}).columns == ["_corrupt_record"]
    assert read_by_format(spark, f"{scratch}/j", "json").columns == ["a"]
    spark.createDataFrame([("a;b\n1;2",)], "value string").write.text(f"{scratch}/c")
    assert read_by_format(spark, f"{scratch}/c", "csv", options={"sep": ";"}).first().asDict() == {"a": 1, "b": 2}
