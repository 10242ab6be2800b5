"""Picking the documents that a step needs without moving all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Ids that are sent to every task: 8 MB of integers. More are joined by a shuffle.
SENT_IDS = 1_000_000


def rows_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the one column of ``ids``. Texts are shuffled only beyond ``SENT_IDS`` ids."""
    ids = cut_lineage(ids.toDF("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi").select(*docs.columns)


def documents_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The doc_id and text of the rows of ``docs`` whose doc_id is in the one column of ``ids``."""
    return rows_in(docs.select("doc_id", "text"), ids)
