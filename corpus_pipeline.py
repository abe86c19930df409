"""From raw documents to a training mix: filter, remove repeated lines and near copies, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)`` whose result is written as Parquet and read by the next.
Stages return the five document columns and drop any others; the last adds ``copy`` and ``shuffle_key``. Nulls,
long texts, ties and duplicate rows are handled as documented by each operator in ``matchform.llm``, and empty
input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.decontamination import find_contamination
from matchform.llm.line_dedup import deduplicate_lines
from matchform.llm.mixing import mix_sources
from matchform.llm.near_duplicates import drop_near_duplicates
from matchform.llm.quality_rules import MIN_WORDS, apply_quality_rules
from matchform.llm.queries import read_table
from matchform.llm.staging import stage, staged
from matchform.session import create_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, drop documents reduced to fragments and recompute ``n_chars``.

    The remainder of a near-duplicate document no longer resembles its original, so the next stage would keep it.
    A document that loses lines is therefore dropped if it is now too short for the quality rules, or under a
    quarter of its original length.
    """
    deduplicated_df = stage(
        deduplicate_lines(
            docs.select(*DOCUMENT_COLUMNS).withColumn("n_chars", F.length("text"))
        )
    )
    is_long_enough = F.col("text").rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")
    filtered_df = deduplicated_df.filter(
        F.expr("n_removed_lines = 0")
        | is_long_enough & F.expr("4L * length(text) >= n_chars")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group and deduplicate identical rows. Texts without words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source in proportion to the square root of its remaining size, then shuffle."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = _apply_stage(docs, stage_fn, sf_dir)
    return docs


@staged
def _apply_stage(
    docs: DataFrame,
    stage_fn: Callable[[SparkSession, DataFrame, str], DataFrame],
    sf_dir: str,
) -> DataFrame:
    return stage_fn(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training mix")
    options = parser.parse_args()
    run(create_session("corpus pipeline"), options.data).write.parquet(options.output)
