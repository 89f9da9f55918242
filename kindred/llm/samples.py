"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), picked by a hash of the id.

    Rows without a label are left out.  The choice doesn't depend on partitions or on order.
    An id that is repeated very often could bring in all its rows at once, so the
    sample never has more than twice ``per_label`` rows for each label.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("of")).agg(F.count(F.lit(1)).alias("size")).collect()
    if not sizes:
        return rows
    size = F.create_map(*[F.lit(x) for r in sizes for x in (r["of"], r["size"])])
    return rows.where(F.pmod(F.xxhash64(id_col), F.element_at(size, F.col(label))) < per_label) \
        .limit(2 * per_label * len(sizes))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[list[str | None], list[int]]:
    """(texts, labels) of a bounded sample of the documents whose ``label`` is 0 or 1.

    The sample is drawn from the narrow label table, so only its own texts are
    read into the join; it has about ``2 * per_label`` rows and is broadcast.
    Of documents that share an id the smallest text counts.
    """
    known = labels.select(F.col(id_col), F.col(label).cast("int").alias("known_label")) \
        .where("known_label in (0, 1)").distinct()
    sample = labelled_sample(known, "known_label", id_col, per_label)
    found = (docs.select(F.col(id_col), F.col(text_col).alias("known_text")).join(F.broadcast(sample), id_col)
             .groupBy(id_col, "known_label").agg(F.min("known_text").alias("known_text")).orderBy(id_col, "known_label").select("known_text", "known_label").toArrow().to_pydict())
    return found["known_text"], found["known_label"]
