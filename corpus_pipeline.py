"""Preparing a training corpus from a table of documents, stage by stage.

Each stage takes the documents that its predecessor kept and decides on all of them. Its result
is written as Parquet and read again, so a lost executor never repeats earlier stages.

Ids may be missing or repeated. The first stage therefore numbers the rows in a column ``ROW``, by
which later stages tell them apart; the last one drops it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import decontamination, jobs, language, mixing, simhash, toxicity
from vaultline.llm.common import packed, written
from vaultline.sources.tables import read_table

ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the stored numbers of their rows, new ones if they bring none."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Drop documents in no language, which are those without a letter, and keep those in ``languages``, if named.

    Without a learned language nothing can be told apart: the letters alone decide.
    """
    model = jobs.learn_languages(docs)
    if not model.languages:
        kept = docs.where(language.has_letter(F.col("text")))
    else:
        found = language.identify(docs.select(packed(docs).alias("doc"), "text"), model)
        # Only texts without a letter have score 0; "und" may also be a label that was learned.
        wanted = F.lit(True) if languages is None else F.col("lang_pred").isin(*languages)
        kept = found.where((F.col("score") > 0) & wanted).select("doc.*")
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = jobs.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs.select(packed(docs).alias("doc"), "text"), model).where("score < 0.5").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and of equal ids the first row.

    A document without an id is kept only if its whole group has none.
    """
    rows = numbered(docs)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = simhash.near_duplicates(rows.select(name.alias("doc_id"), "text"), jobs.SHINGLE, jobs.MAX_BITS)
    row, first = F.col("doc_id")[ROW], F.col("component_id")[ROW]
    copies = written(groups.where(row != first).select(row.alias(ROW)), "copies")
    return rows.join(copies, ROW, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: every document as often as its source's weight asks, numbered by ``copy``."""
    rows = numbered(docs)
    mix = written(mixing.mix_sources(rows, jobs.MIX_WEIGHTS, key=ROW).where("copies > 0").select(ROW, "copies"), "mix")
    # One row a document: a table that grows like the corpus is never broadcast.
    taken = rows.join(mix.hint("merge"), rows[ROW] == mix[ROW])
    columns = (rows[c] for c in docs.columns if c not in ("copy", ROW))
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), mix.copies)).alias("copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
