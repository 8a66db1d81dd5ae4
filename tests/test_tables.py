from enrichkit.sources.tables import read_table


def test_tables_are_never_dealt_anew(spark, scratch):
    spark.range(100).coalesce(1).write.parquet(f"{scratch}/api_responses.parquet")
    plan = read_table(spark, scratch, "api_responses")._jdf.queryExecution().toString()
    assert "Repartition" not in plan and "Exchange" not in plan
