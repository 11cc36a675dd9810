"""Run checkpointed corpus stages, so that an interrupted run resumes at its unfinished stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout import storage
from tieout.llm.tables import read_table
from tieout.sinks.parquet import save_or_validate_settings

# A stage name and a transform that takes the session, the current documents and the input directory.
type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order on the ``documents`` table and return the final output.

    Each output is written as Parquet under ``<output_dir>/<number>_<name>`` and read back as the
    next stage's input. Completed stages are skipped, even if the input tables have since changed.
    A stage that was started with a different ``data_dir`` or different upstream stages is rejected.
    """
    output_root = storage.resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, data_dir, "documents")
    upstream_stages = []
    for number, (name, transform) in enumerate(stages, 1):
        stage_dir = f"{output_root}/{number}_{name}"
        lineage = {
            "data_dir": str(data_dir).rstrip("/"),
            "order of stages": upstream_stages,
        }
        save_or_validate_settings(spark, f"{stage_dir}/origin", **lineage)
        if not storage.list_completed_attempts(spark, stage_dir, "rows"):
            storage.write_attempt(
                transform(spark, docs, data_dir).write, stage_dir, "rows"
            )
        docs = spark.read.parquet(
            f"{stage_dir}/{storage.list_completed_attempts(spark, stage_dir, 'rows')[0]}"
        )
        upstream_stages.append(name)
    return docs
