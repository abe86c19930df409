"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a compact audit table.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Long values are
reported as SHA-256 digests; the underlying operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.llm.chat_format import parse_chat, extract_loss_text
from matchform.llm.decontamination import find_contamination
from matchform.llm.labelled import is_held_out
from matchform.llm.line_dedup import deduplicate_lines
from matchform.llm.mixing import mix_sources
from matchform.llm.near_duplicates import group_near_duplicates
from matchform.llm.quality_classifier import fit_quality_model, score_quality
from matchform.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from matchform.llm.repeated_passages import remove_repeated_passages
from matchform.llm.staging import stage
from matchform.llm.substring_dedup import remove_repeated_windows
from matchform.llm.toxicity import fit_toxicity_model, score_toxicity
from matchform.llm.whitening import (
    VectorStats,
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)

# Embeddings are quantized to this many steps per unit, so that sums are exact and near-duplicates become equal.
GRID_STEPS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the weighted vote of the quality rules."""
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark items and whether it is contaminated."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
    )
    return overlap_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages that occur more than once in the corpus."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    summary_exprs = (
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing near-duplicates of earlier lines in the corpus."""
    deduped_df = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    return _select_score_columns(
        score_toxicity(
            docs,
            fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic")),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    grouped_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    return _select_score_columns(
        score_quality(
            docs,
            fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality")),
        )
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows that also occur in an earlier document."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each valid embedding, fitted on the ``n`` distinct quantized vectors.

    ``deviation`` is the exact squared distance from their mean, times ``n`` squared, or null on 64-bit overflow.
    """
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized_df = valid_df.selectExpr(
        "vec_id",
        f"transform(embedding, c -> floor({GRID_STEPS} * double(c))) AS embedding",
    )
    distinct_df = stage(quantized_df.select("embedding").distinct())
    model = fit_whitening(distinct_df)
    whitened_df = whiten(
        quantized_df.withColumn("deviation", _scaled_deviation(model.spread)), model
    )
    components_df = whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode_outer(whitened) AS (place, whitened)"
    )
    return components_df.filter("place IS NOT NULL").selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.spread.n_vectors}L AS n",
        "deviation",
        "whitened",
        f"CAST({sql.array(map(sql.double, model.explained))} AS array<double>)[place] AS explained",
        f"{sql.double(identity_error(distinct_df, model))} AS identity_error",
    )


def compute_proof_digests(verified_df: DataFrame) -> DataFrame:
    """Replace each proof in the output of ``verify_documents`` with a digest of its sibling hashes."""
    digest_expr = "sha2(concat_ws('', transform(proof, step -> step.left || step.right)), 256) AS proof_sha256"
    return verified_df.selectExpr(
        "doc_id", "leaf", "subroot", "root", digest_expr, "folded_root", "verified"
    )


def compute_chat_digests(parts_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and return digests of each conversation's turns and loss text.

    Each part is parsed independently. Partial SHA-256 digests cannot be combined, so this audit, unlike the
    formatting step, then concatenates the parsed content of all parts of a conversation.
    """

    def hash_in_part_order(column: str) -> Column:
        return F.sha2(
            F.concat_ws(
                "", F.sort_array(F.collect_list(F.struct("part", column)))[column]
            ),
            256,
        )

    parsed_columns = {
        "turns": parse_chat(F.col("formatted")),
        "trained": extract_loss_text(parts_df.formatted, parts_df.loss_spans),
    }
    transcript = F.expr(
        "concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n'))"
    )
    return (
        parts_df.withColumns(parsed_columns)
        .withColumn("transcript", transcript)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            hash_in_part_order("transcript").alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            hash_in_part_order("trained").alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )


def _scaled_deviation(stats: VectorStats) -> Column:
    totals = sql.array(f"try_cast('{total}' AS bigint)" for total in stats.totals)
    diff_lambda = (
        f"(x, total) -> try_subtract(try_multiply({stats.n_vectors}L, x), total)"
    )
    diffs_expr = f"zip_with(embedding, CAST({totals} AS array<bigint>), {diff_lambda})"
    return F.expr(
        f"aggregate({diffs_expr}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))"
    )


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def _select_score_columns(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
