"""Join an operator's findings back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def _join_key(doc_id_col: str, text_hash: Column) -> Column:
    """Build the join key as a struct, which makes the id comparison null-safe."""
    return struct(
        col(doc_id_col).cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents (alias ``document``) to findings (alias ``finding``) on id and text hash.

    Findings grow with the corpus, so a sort-merge join is used instead of a broadcast. This keeps
    the query plan the same at any scale.
    """
    document_key = _join_key("document.doc_id", xxhash64("document.text"))
    finding_key = _join_key("finding.doc_id", col("finding.text_hash"))
    hinted_findings = findings.alias("finding").hint("merge")
    return documents.alias("document").join(
        hinted_findings, document_key == finding_key, how
    )
