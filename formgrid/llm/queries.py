"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Each ``*_SQL`` constant is the DuckDB SQL equivalent of the query above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.llm import spans
from formgrid.llm.decontamination import mark_contamination
from formgrid.llm.importance import sample_by_importance
from formgrid.llm.jaccard import group_similar
from formgrid.llm.language import identify_languages, train_language_model
from formgrid.llm.lines import remove_repeated_lines
from formgrid.llm.mixing import plan_mix
from formgrid.llm.neighbours import top_k
from formgrid.llm.passages import remove_repeated_passages
from formgrid.llm.samples import held_out
from formgrid.llm.simhash import group_near_duplicates
from formgrid.llm.surrogates import derive_corpus_key, replace_personal_data
from formgrid.llm.toxicity import score_toxicity, train_toxicity_model
from formgrid.sources.tables import table_path

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2

SECRET_SETTING = "spark.formgrid.surrogates.secret"


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every 100th vector, using fixed point for exact scores."""

    def to_fixed_point(x):
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024))

    vectors = read(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", to_fixed_point))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    marked = mark_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS run
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
        unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read(spark, data_dir), MIX_WEIGHTS, [MIX_BUDGET], MIX_MAX_EPOCHS)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    The key comes from the session's :data:`SECRET_SETTING`, or is derived from the corpus if unset.
    """
    docs = read(spark, data_dir)
    key = spark.conf.get(SECRET_SETTING, "").encode() or derive_corpus_key(docs)
    n_replaced = F.size("replaced").cast("long").alias("n_replaced")
    return replace_personal_data(docs, key).select(
        "doc_id", "text", n_replaced, "replaced"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a result hash."""
    return remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        spans.total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines; return each document's remaining text and removal counts."""
    return remove_repeated_lines(read(spark, data_dir)).select(
        "doc_id",
        "text",
        spans.total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return group_similar(read(spark, data_dir))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark and its rank in the 25% sample."""
    return sample_by_importance(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
