"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve the input columns. Empty input produces empty output, texts are never truncated
for processing, and a null ``doc_id`` sorts last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.llm.decontamination import decontaminate
from formgrid.llm.language import LETTER, filter_by_language, train_language_model
from formgrid.llm.lines import remove_repeated_lines
from formgrid.llm.mixing import mix_sources
from formgrid.llm.queries import MIX_BUDGET, MIX_MAX_EPOCHS, MIX_WEIGHTS, read
from formgrid.llm.rows import eager_shuffle_cleanup
from formgrid.llm.simhash import drop_near_duplicates
from formgrid.sources.tables import table_path
from formgrid.storage.files import exists
from formgrid.storage.scratch import stage_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop texts that clearly match no language.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not drop
    a row. If no document is labelled, there is no training data, so every text with a letter is kept.
    A text tied between two languages is kept, and duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.families
        else docs.filter(docs.text.rlike(LETTER))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Null texts, empty texts and duplicate rows pass
    through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_modified = F.size("removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Line deduplication removes exactly the content that a near duplicate shares with its original,
    so documents are compared on both their current text and their raw text from the ``documents``
    table, if it exists. Duplicate rows collapse to one row, as do all texts with no words,
    including nulls.
    """
    raw_docs = (
        read(spark, sf_dir) if exists(spark, table_path(sf_dir, "documents")) else None
    )
    return drop_near_duplicates(docs, uncut=raw_docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to each source's target weight, numbering the copies in ``epoch``.

    A null source is treated as a separate source, texts with no words are dropped, and duplicate
    rows are sampled together. An existing ``epoch`` column is overwritten.
    """
    return mix_sources(docs, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_EPOCHS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``.

    Each stage is materialized before the next one reads it. Its output and intermediate tables are
    released once the next stage is materialized, so only the final mix remains.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read(spark, sf_dir)
        name, stage_fn = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir), name
        )

    with eager_shuffle_cleanup(spark):
        return run_stages(len(STAGES))
