"""Workspace report tables covering data quality, data profiling, stored features and trained models."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.model.recommend import format_example_lines
from shelfrank.plans.stages import PROFILE_FIGURES, Workspace
from shelfrank.sources import filesystem


def build_report_sections(workspace: Workspace) -> Iterator[tuple[str, DataFrame]]:
    """Yield a title and a small DataFrame per section. Sections for stages that have not run are omitted or empty."""
    spark = workspace.spark
    if filesystem.exists(spark, workspace.quality_report_path):
        quality_df = spark.read.parquet(workspace.quality_report_path)
        yield "Quality summary", quality_df.drop("columns", "metrics")
        yield "Quality metrics", quality_df.select(
            "dataset", F.explode("metrics").alias("metric", "value")
        )
    if filesystem.exists(spark, workspace.profile_path):
        for name in PROFILE_FIGURES:
            yield name.replace("_", " ").capitalize(), spark.read.parquet(
                f"{workspace.profile_path}/{name}"
            )
    yield "Serving tables", workspace.serving.sizes()
    yield "Feature versions", workspace.features.versions()
    yield "Training runs", workspace.training.log()
    if workspace.training.record() is not None:
        yield "Example recommendations", format_example_lines(
            workspace.training.model(), workspace.features.read()
        )
