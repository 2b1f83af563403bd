"""Pseudonymize personal data (PII) with realistic surrogates that are consistent across a corpus.

Street, email, IP and MAC addresses, phone, card, bank account and social security numbers, and
secrets are detected by pattern (:mod:`formgrid.llm.entities`). Names are learned from the corpus
(:mod:`formgrid.llm.names`), so a name identified by a title in one document is also replaced where
it appears without one in another. If a document contains a full name, its variants in lowercase
text, handles and links are replaced too.

Each entity maps to one surrogate regardless of location or formatting, which preserves references
to the same person. Surrogates are unique and never collide with a value or word in the corpus.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from formgrid.errors import LimitError
from formgrid.llm.batches import map_text_batches
from formgrid.llm.entities import mask_mentions, find_mentions
from formgrid.llm.inventions import (
    NAME_KINDS,
    generate_surrogate,
    substitute_initial,
    format_surrogate,
)
from formgrid.llm.names import count_words, learn_names
from formgrid.llm.phrases import UNKNOWN, find_name_variants, find_phrases
from formgrid.llm.rows import (
    KEY,
    join_results,
    derive_columns,
    key_columns,
    temp_column_name,
    stage_with_shuffle_cleanup,
    text_bytes,
)
from formgrid.operators.bounded import union_all
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage_result

MAX_ATTEMPTS = 60

_ENTITY_KEY = ["kind", "entity"]
_PHRASE_FIELDS = {
    "words": pa.list_(pa.string()),
    "cue": pa.int32(),
    "gender": pa.int32(),
    "opens": pa.bool_(),
}
_FINDINGS_TYPE = pa.struct(
    {
        "entities": pa.list_(pa.struct(dict.fromkeys(_ENTITY_KEY, pa.string()))),
        "phrases": pa.list_(pa.struct(_PHRASE_FIELDS)),
    }
)
_CANDIDATE_TYPE = pa.struct({"surrogate": pa.string(), "tag": pa.binary()})
_REPLACED_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "replaced": _REPLACED_TYPE})


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``replaced``, their kinds and code point spans.

    Surrogates preserve the format, capitalization and script of each mention. Names also keep their
    gender, cards their network and checksum, bank accounts their country and checksum, and streets
    their type. Names are detected in cased scripts, through to their last word. The result is
    deterministic for a given secret ``key`` and corpus. The job fails if a format has so few unused
    values that an entity collides :data:`MAX_ATTEMPTS` times.

    Texts without PII, including null and empty ones, are unchanged. See :mod:`formgrid.llm` for the
    handling of null ids, duplicate rows, long texts, column name conflicts and empty tables.
    """
    if not key:
        raise ValueError("the key must not be empty")
    # Tables that map entities to surrogates would allow re-identification, so none are retained.
    edits = stage_result(docs.sparkSession, partial(_build_edits, docs, key), "edits")

    def build_output_columns(result: Column) -> dict[str, Column]:
        replaced = F.coalesce(
            result["replaced"], F.array().cast(from_arrow_type(_REPLACED_TYPE))
        )
        return {"text": F.coalesce(result["text"], F.col("text")), "replaced": replaced}

    edits_col = temp_column_name()
    doc_edits = F.col(edits_col)["edits"]
    rewrite_udf = F.arrow_udf(_make_rewriter(key), from_arrow_type(_REWRITTEN_TYPE))
    rewritten = rewrite_udf(F.when(doc_edits.isNotNull(), text_bytes()), doc_edits)
    return derive_columns(
        join_results(docs, edits, edits_col), rewritten, build_output_columns
    ).drop(edits_col)


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key that can only be reproduced with access to all the original texts.

    The key changes with the corpus. To keep surrogates stable across corpora, use your own secret.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(38)")) for seed in range(4)
    )
    return " ".join(map(str, docs.agg(*hash_sums).first())).encode()


def _build_edits(docs: DataFrame, key: bytes) -> DataFrame:
    """Collect the HMAC tag, kind and surrogate of every entity in each document that contains PII."""
    findings_expr = map_text_batches(
        _extract_findings, from_arrow_type(_FINDINGS_TYPE)
    ).alias("found")
    findings = stage_with_shuffle_cleanup(
        docs.select(*key_columns(), findings_expr).select(*KEY, "found.*"), "mentions"
    )
    vocabulary = stage_with_shuffle_cleanup(count_words(docs), "words")

    phrases = findings.select(*KEY, F.inline("phrases"))
    name_mentions = (
        learn_names(phrases, vocabulary)
        .find(phrases)
        .withColumnRenamed("word", "entity")
    )
    pattern_mentions = findings.select(
        *KEY, F.inline("entities"), F.lit(UNKNOWN).alias("gender")
    )
    mentions = stage_with_shuffle_cleanup(
        pattern_mentions.unionByName(name_mentions), "mentions"
    )
    surrogates = _assign_surrogates(
        mentions.select(*_ENTITY_KEY, "gender").distinct(), vocabulary, key
    )
    mentions_by_doc = lookup_join(mentions, surrogates, _ENTITY_KEY).groupBy(*KEY)
    return mentions_by_doc.agg(
        F.collect_set(F.struct("tag", "kind", "surrogate")).alias("edits")
    )


def _assign_surrogates(
    entities: DataFrame, vocabulary: DataFrame, key: bytes
) -> DataFrame:
    """Assign each entity a unique ``surrogate`` that does not occur in the corpus.

    Entities whose candidate collides are retried. Given names and surnames share a namespace with
    the whole vocabulary, so a surrogate never collides with an undetected name.
    """

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array, genders: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (kinds, values, attempts, genders))
        )
        return pa.array(
            [
                (generate_surrogate(key, *row), _entity_tag(key, *row[:2]))
                for row in rows
            ],
            _CANDIDATE_TYPE,
        )

    pending = stage_with_shuffle_cleanup(entities, "entities")
    pool = F.when(F.col("kind").isin(*NAME_KINDS), "word").otherwise(F.col("kind"))
    join_keys = ["pool", "surrogate"]
    corpus_values = (
        pending.select(pool, "entity")
        .union(vocabulary.select(F.lit("word"), "word"))
        .toDF(*join_keys)
    )
    assigned = []
    candidate_udf = F.arrow_udf(generate_candidates, from_arrow_type(_CANDIDATE_TYPE))
    for attempt in range(MAX_ATTEMPTS):
        candidate = candidate_udf(*_ENTITY_KEY, F.lit(attempt), "gender").alias("offer")
        candidates = (
            pending.select("*", pool.alias("pool"), candidate)
            .select("*", "offer.*")
            .drop("offer")
        )
        candidates = stage_with_shuffle_cleanup(candidates, "surrogates")
        used_values = union_all(
            df.select(*join_keys) for df in [corpus_values, *assigned]
        )
        collisions = (
            used_values.join(candidates, join_keys, "left_semi")
            .distinct()
            .withColumn("taken", F.lit(True))
        )
        is_first = (
            F.row_number().over(Window.partitionBy(*join_keys).orderBy("entity")) == 1
        )
        checked = candidates.join(collisions, join_keys, "left").withColumn(
            "granted", is_first & F.isnull("taken")
        )
        checked = stage_with_shuffle_cleanup(checked, "surrogates")
        assigned.append(checked.where("granted"))
        pending = checked.where(~F.col("granted")).select(*entities.columns)
        if pending.isEmpty():
            return union_all(assigned).select(*_ENTITY_KEY, "tag", "surrogate")
    raise LimitError(
        f"the corpus leaves too few free values of the kind {pending.first().kind}"
    )


def _entity_tag(key: bytes, kind: str, entity: str) -> bytes:
    """Return the HMAC tag stored instead of the raw entity in the edits table, which outlives the job."""
    return hmac.digest(
        key, f"{'word' if kind in NAME_KINDS else kind} {entity}".encode(), "sha256"
    )[:12]


def _extract_findings(texts: list[bytes]) -> pa.Array:
    """Extract the distinct entities and phrases from each text."""
    rows = []
    for text in (raw_text.decode(errors="replace") for raw_text in texts):
        mentions = find_mentions(text)
        phrases = {
            phrase[: len(_PHRASE_FIELDS)]
            for phrase in find_phrases(mask_mentions(text, mentions))
        }
        rows.append((list({mention[2:] for mention in mentions}), list(phrases)))
    return pa.array(rows, _FINDINGS_TYPE)


def _make_rewriter(key: bytes) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def rewrite(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edit_lists.to_pylist())
        rewritten = [
            edits and _apply_edits(key, text.decode(errors="replace"), edits)
            for text, edits in rows
        ]
        return pa.array(rewritten, _REWRITTEN_TYPE)

    return rewrite


def _apply_edits(key: bytes, text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, replacement in sorted(_iter_replacements(key, text, edits)):
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _iter_replacements(
    key: bytes, text: str, edits: list[dict]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, replacement)`` for each mention.

    Initials are replaced along with a name in the same phrase.
    """
    edits_by_tag = {edit["tag"]: edit for edit in edits}
    mentions = find_mentions(text)

    def replace_entity(start: int, end: int, kind: str, entity: str) -> tuple | None:
        edit = edits_by_tag.get(_entity_tag(key, kind, entity))
        return edit and (
            start,
            end,
            edit["kind"],
            format_surrogate(kind, text[start:end], edit["surrogate"]),
        )

    def replace_name(start: int, end: int) -> tuple | None:
        return replace_entity(start, end, "surname", text[start:end].casefold())

    yield from starmap(replace_entity, mentions)
    masked_text = mask_mentions(text, mentions)
    name_replacements = []
    name_pairs = set()
    for *_, spans in find_phrases(masked_text):
        if phrase_replacements := list(filter(None, starmap(replace_name, spans))):
            name_replacements += phrase_replacements
            words = [
                text[start:end].casefold() for start, end, *_ in phrase_replacements
            ]
            name_pairs.update(pairwise(words), ((words[0], word) for word in words[1:]))
            initial_positions = (start for start, end in spans if end - start == 1)
            yield from (
                (pos, pos + 1, "initial", substitute_initial(key, text[pos]))
                for pos in initial_positions
            )
    yield from name_replacements
    yield from starmap(
        replace_name,
        find_name_variants(mask_mentions(masked_text, name_replacements), name_pairs),
    )
