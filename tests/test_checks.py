"""Tests for running column-level data quality checks on multiple models at once."""

from pyspark.sql.functions import spark_partition_id

from starmill.quality.checks import ColumnTests, run_checks
from starmill.runtime import create_small_dataframe


def test_checking_models_together_preserves_per_model_parallelism(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        }
    )
    models = {
        name: spark.range(start, start + 8000, 1, 2)
        .repartition("id")
        .withColumn("task", spark_partition_id())
        for start, name in enumerate("abcd")
    }

    def count_tasks(names):
        # All rows in a task share a partition ID, so each task produces one uniqueness failure.
        return [
            check.failures
            for check in run_checks(
                models, dict.fromkeys(names, ColumnTests(unique=["task"]))
            )
        ]

    standalone_counts = [count for name in models for count in count_tasks([name])]
    assert min(standalone_counts) >= 8
    assert count_tasks(models) == standalone_counts


def test_failures_are_counted_per_model(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a"), (1, None), (1, "a"), (None, "b"), (None, "b")],
        "id int, name string",
    )
    models = {"all": df, "first": df.where("id = 1"), "empty": df.where("false")}
    tests_by_model = dict.fromkeys(
        models, ColumnTests(keys=["id"], unique=["name"])
    ) | {"untested": ColumnTests()}
    assert run_checks(models, tests_by_model) == [
        (model, column, kind, failures, failures == 0)
        for model, counts in {
            "all": (2, 1, 2),
            "first": (0, 1, 1),
            "empty": (0, 0, 0),
        }.items()
        for (column, kind), failures in zip(
            [("id", "not_null"), ("id", "unique"), ("name", "unique")], counts
        )
    ]
    assert run_checks({}, {}) == []
