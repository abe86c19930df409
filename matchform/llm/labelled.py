"""Select labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.staging import stage


def is_held_out() -> Column:
    """Flag the one third of ids whose labels are held out for evaluation."""
    return F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of at most ``max_docs`` ids labelled 0 or 1.

    Null and other labels are ignored. A text with several labels is deduplicated by majority vote, with ties
    resolved to 1. Only the sampled ids are broadcast, so the corpus is scanned without being shuffled.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
    )
    valid_labels = stage(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    uniform_hash = F.expr("shiftrightunsigned(xxhash64(doc_id), 11)") / 2.0**53
    candidates = valid_labels.filter(
        uniform_hash * valid_labels.count() < 2 * max_docs + 100
    )
    sampled_labels = candidates.orderBy(uniform_hash, "doc_id").limit(max_docs)
    texts = docs.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    ).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("text").agg(F.expr("int(avg(share) >= 0.5) AS label"))
