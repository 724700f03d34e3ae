"""Filter documents using keep/drop decisions keyed by document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the kept documents with all their columns. ``decisions`` has ``doc_id`` and ``kept`` for every row.

    An id is retained if any of its rows is kept, and rows are deduplicated on id and text. Rows with a null id
    cannot be matched to a decision, so they are all retained.

    Only dropped or duplicated ids are joined to the documents. They are materialized first so that Spark knows their
    size and can broadcast them if they are within the broadcast threshold, which avoids shuffling the text.
    """
    by_id = decisions.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats_df = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids_df = materialize(
        id_stats_df.filter("NOT kept OR rows > 1").drop("rows")
    )
    join_condition = documents["doc_id"] == affected_ids_df["doc_id"]
    unaffected_df = documents.join(affected_ids_df, join_condition, "left_anti")
    duplicate_ids_df = affected_ids_df.filter("kept")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    return unaffected_df.union(
        documents.join(duplicate_ids_df, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
