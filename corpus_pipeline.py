"""Pipeline from raw documents to training token files. Each stage consumes the full output of the previous stage.

A stage takes the session, the documents and the directory containing `labels` and `benchmark`. Every stage but the
last preserves its input columns, regardless of their names. Empty input produces empty output, null text is treated as
empty, and text is never truncated. Each stage documents how it handles ties and null or duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.llm import jobs
from leadsieve.llm.decontamination import drop_contaminated
from leadsieve.llm.mixing import apply_mix
from leadsieve.llm.near_dedup import drop_near_duplicates
from leadsieve.llm.tables import read_corpus_table, working_tables
from leadsieve.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop each row whose own text scores 0.5 or higher."""
    return drop_toxic(docs, jobs.fit_production_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the largest id in each near-duplicate cluster. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows sharing an id (including null) are dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that its source meets its target. Duplicate rows are counted separately."""
    return apply_mix(docs, jobs.plan_production_mix(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids, ordered by `doc_id` with nulls first, and return a listing of the rows read back."""
    return jobs.write_training_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the result of the last one.

    Intermediate results are materialized as Parquet in the shared directory. Token files are written to `output`, or by
    default to scratch storage that lasts for the lifetime of the application.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output)
