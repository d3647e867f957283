"""The cell store and the streams that feed it."""
from ledgerlens.streaming import store


def test_tasks_of_the_cell_store_stay_small(spark, tmp_path, monkeypatch):
    """More rows are gathered by more tasks, and each cell keeps its record with the smallest number."""
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    rows = spark.range(2000, numPartitions=1).selectExpr(
        "id AS record_no", "concat('c', id % 500) AS company", "'2020-03-31' AS period", "'Notes' AS report",
        "1 AS sortid", "CAST(id AS DOUBLE) AS amount")
    for batch, part in enumerate((rows.where("id >= 700"), rows.where("id < 700"))):
        store.merge_rows(spark, part, str(tmp_path), batch)
    current = store.read_store(spark, str(tmp_path))
    assert current.rdd.getNumPartitions() == 11  # 500 cells in each batch
    assert {(r["company"], r["amount"]) for r in current.collect()} == {(f"c{i}", float(i)) for i in range(500)}
