"""Numbers without gaps for the rows of each group, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.scratch import stored


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with two more columns: ``place``, from 0 within each group, and ``total``, its rows.

    ``rows`` must have each task's rows of one group together, as
    ``sortWithinPartitions`` leaves them; places follow the order of the tasks,
    then that of their rows. No group is gathered: each task's run of a group is
    counted, and only these counts are added up. ``group`` must not be null.
    """
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("at", 33).alias("task")
    runs = rows.groupBy(group, task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy(group)
    before = F.sum("n").over(of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.select(group, "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("total")), "runs")
    return rows.withColumn("task", task).join(runs, [group, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")
