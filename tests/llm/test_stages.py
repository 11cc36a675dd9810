import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_column, documents
from tieout.llm.stages import run_stages


def drop_nulls(spark, docs, data_dir):
    return docs.dropna()


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def crash(spark, docs, data_dir):
    """Simulate a stage that fails while its output is being written."""
    return docs.withColumn("text", F.raise_error("cut off").cast("string"))


@pytest.fixture
def data_dir(spark, tmp_path):
    documents(spark, ["a", None, "b"]).write.parquet(
        f"{tmp_path}/tables/documents.parquet"
    )
    return f"{tmp_path}/tables"


def test_resumed_run_skips_completed_stages(spark, data_dir, output_dir):
    with pytest.raises(SparkRuntimeException, match="cut off"):
        run_stages(
            spark, [("first", drop_nulls), ("second", crash)], data_dir, output_dir
        )
    resumed_df = run_stages(
        spark, [("first", crash), ("second", shout)], f"{data_dir}/", output_dir
    )
    assert collect_column(resumed_df, "text") == ["A", "B"]


def test_rejects_resume_with_different_stages_or_input(
    spark, data_dir, output_dir, tmp_path
):
    stages = [("first", drop_nulls), ("second", shout)]
    run_stages(spark, stages, data_dir, output_dir)
    with pytest.raises(ValueError, match="order of stages"):
        run_stages(spark, [("other", shout), ("second", shout)], data_dir, output_dir)
    documents(spark, ["c"]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="data_dir"):
        run_stages(spark, stages, str(tmp_path), output_dir)
