"""Track each employee's yearly progress toward the well-being goal from the activity stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from stridebook.errors import ConfigurationError
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_batch_applied,
    read_table_stream,
    start,
)

_KEY = ["employee_id", "annee"]


def track_progress(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update `wellbeing_progress` with each employee's yearly activity count and the activity that met the goal.

    Late-arriving data can change when the goal was met, so each row retains up to `goal` of the year's earliest
    activities.
    """
    goal = warehouse.parameters().min_activites_be
    progress_table = warehouse.table("wellbeing_progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(progress_table, batch_id):
            return
        metadata = {"batch_id": batch_id, "goal": goal}
        batch_counts = aggregate_yearly_counts(
            batch_df, warehouse.read("employees"), goal
        )
        if batch_id == 0:
            progress_table.replace(with_milestone(batch_counts, goal), metadata)
        elif progress_table.note().get("goal") != goal:
            raise ConfigurationError(
                "min_activites_be has changed; start this stream over with a new checkpoint"
            )
        else:
            progress_table.merge(
                with_milestone(
                    merge_yearly_counts(batch_counts, progress_table.read(), goal), goal
                ),
                metadata,
            )

    stream_df = read_table_stream(warehouse, "activities", schedule).select(
        "id", "employee_id", "date_debut"
    )
    return start(warehouse, "wellbeing_progress", stream_df, process_batch, schedule)


def aggregate_yearly_counts(
    activities: DataFrame, employees: DataFrame, goal: int
) -> DataFrame:
    """Compute `nb_activites` and collect the first `goal` activities as `earliest`, per known employee and year.

    Spark applies the rank limit within each task before the shuffle, so a skewed key such as a shared account
    shuffles at most `goal` rows per task.
    """
    with_year_df = activities.withColumn("annee", year("date_debut"))
    counts = with_year_df.groupBy(*_KEY).agg(count("*").alias("nb_activites"))
    earliest_activities = (
        with_year_df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*_KEY).orderBy("date_debut", "id")),
        )
        .filter(col("place") <= max(goal, 1))
        .groupBy(*_KEY)
        .agg(sort_array(collect_list(struct("date_debut", "id"))).alias("earliest"))
    )
    return counts.join(earliest_activities, _KEY).join(
        employees.select(col("id").alias("employee_id")), "employee_id"
    )


def merge_yearly_counts(
    batch_counts: DataFrame, existing_counts: DataFrame, goal: int
) -> DataFrame:
    """Combine each row of `batch_counts` with the existing aggregates for the same employee and year."""
    previous_df = existing_counts.select(
        *_KEY,
        col("nb_activites").alias("nb_before"),
        col("earliest").alias("earliest_before"),
    )
    merged_earliest = sort_array(
        concat("earliest", coalesce("earliest_before", array()))
    )
    return batch_counts.join(previous_df, _KEY, "left").select(
        *_KEY,
        (col("nb_activites") + coalesce("nb_before", lit(0))).alias("nb_activites"),
        F.slice(merged_earliest, 1, max(goal, 1)).alias("earliest"),
    )


def with_milestone(yearly_counts: DataFrame, goal: int) -> DataFrame:
    """Add the number of activities still needed, and the start time and ID of the activity that met the goal."""
    milestone = get("earliest", goal - 1)
    return yearly_counts.withColumns(
        {
            "nb_missing": greatest(goal - col("nb_activites"), lit(0)),
            "reached_at": milestone["date_debut"],
            "reached_by": milestone["id"],
        }
    )
