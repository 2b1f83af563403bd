"""Learn person names and their genders from a corpus.

1. Count every word in the corpus. A word is a *common word* (``ordinary``) if it is mostly
   lowercase, mostly follows an article, or only ever appears at the start of a sentence.
2. Classify a phrase from :mod:`formgrid.llm.phrases` as a name if its evidence score is at least
   two. A title or a known given name scores two; a greeting, a pronoun and each uncommon word one.
3. Each word in these names votes for given name or surname based on its position, and for a gender
   based on titles and pronouns.
4. Add the learned given names to the known set and classify the phrases again.

All tables are joined in Spark, so they can scale with the corpus.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import SLICE_BYTES, slice_by_bytes
from formgrid.llm.phrases import (
    DOUBTFUL,
    FEMALE,
    INTRODUCED,
    LETTERS,
    MALE,
    PLAIN,
    THING,
    TITLED,
    UNKNOWN,
)
from formgrid.llm.rows import stage_with_shuffle_cleanup, text_bytes
from formgrid.operators.bounded import local_frame
from formgrid.operators.skew import lookup_join

# Frequent given names used to bootstrap learning, by gender.
SEED_NAMES = {
    FEMALE: """
        Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika
        Nathalie Olivia Patricia Petra Sabine Sarah Sofía Sophie Susan Ursula
        Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""",
    MALE: """
        Andreas Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques James
        Javier John Jorge José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Nicolas Pablo
        Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang
        Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей""",
}
_SEED_GENDERS = {
    name.casefold(): gender
    for gender, names in SEED_NAMES.items()
    for name in names.split()
}

# Given name suffixes, used as a fallback when there is no other evidence of gender.
_GENDER_SUFFIX_PATTERNS = {
    FEMALE: "([aαηая]|elle|ette|ine)$",
    MALE: "([oσй]|us|[eo]rt|ald|[aeo]n)$",
}

_ROUNDS, _ENOUGH_EVIDENCE = 2, 2
_PHRASE_KEY = ["words", "cue", "gender", "opens"]

# A task flushes its partial counts once it exceeds this many distinct tokens.
_TOKEN_BATCH_SIZE = 500_000

_PUNCTUATION = string.punctuation.replace("@", "") + "¡¿«»‘’“”„"


class NameTable(NamedTuple):
    """Lookup tables of the names learned from a corpus. Words are case-folded."""

    words: DataFrame
    """Each name's ``word``, ``kind`` and ``gender``, with ``ordinary`` flagging common words."""
    phrases: DataFrame
    """Each ``phrase`` classified as a name, with one row per ``word`` in the name."""

    def find(self, phrases: DataFrame) -> DataFrame:
        """Return one row per name ``word`` in ``phrases``, with its ``kind`` and ``gender``.

        A common word such as ``Green`` matches only within a name phrase; others match anywhere.
        """
        phrase_words = phrases.withColumn("phrase", _phrase_id()).withColumn(
            "word", F.explode("words")
        )
        matches = stage_with_shuffle_cleanup(
            lookup_join(phrase_words.drop(*_PHRASE_KEY), self.words, ["word"]), "names"
        )
        common_matches = lookup_join(
            matches.filter("ordinary"), self.phrases, ["phrase", "word"], "left_semi"
        )
        return (
            matches.filter(~F.col("ordinary"))
            .unionByName(common_matches)
            .drop("phrase", "ordinary")
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each case-folded ``word`` with ``n_lower``, its count of lowercase uses in prose."""

    def to_word_counts(token_counts: Counter) -> pa.RecordBatch:
        word_counts = Counter()
        for token, count in token_counts.items():
            stripped = token.strip(_PUNCTUATION)
            if stripped.isalpha():
                word_counts[stripped.casefold()] += count * stripped.islower()
            else:
                word_counts.update(
                    dict.fromkeys(LETTERS.findall(stripped.casefold()), 0)
                )
        columns = pa.array(list(word_counts), pa.string()), pa.array(
            list(word_counts.values()), pa.int64()
        )
        return pa.record_batch(list(columns), ["word", "n_lower"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for batch in batches:
            for row_slice in slice_by_bytes(batch[0], SLICE_BYTES):
                token_counts.update(
                    b" ".join(batch[0][row_slice].to_pylist())
                    .decode(errors="replace")
                    .split()
                )
                if len(token_counts) > _TOKEN_BATCH_SIZE:
                    yield to_word_counts(token_counts)
                    token_counts.clear()
        yield to_word_counts(token_counts)

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "word string, n_lower long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n_lower").alias("n_lower"))


def learn_names(phrases: DataFrame, vocabulary: DataFrame) -> NameTable:
    """Learn names from a corpus's ``phrases`` and its materialized :func:`count_words` output."""
    seeds = local_frame(
        phrases.sparkSession, _SEED_GENDERS.items(), "word string, seeded int"
    )
    # Most phrases are a single sentence-initial or all-caps word, which provides no evidence.
    has_case_signal = ~F.col("opens") & (F.col("cue") != DOUBTFUL)
    is_informative = (
        (F.size("words") > 1)
        | has_case_signal
        | F.col("words")[0].isin(list(_SEED_GENDERS))
    )
    phrase_counts = phrases.filter(is_informative).groupBy(*_PHRASE_KEY).count()
    phrase_words = phrase_counts.select(
        _phrase_id().alias("phrase"),
        *phrase_counts.drop("words").columns,
        F.size("words").alias("n_words"),
        F.posexplode("words").alias("at", "word"),
    )
    phrase_words = stage_with_shuffle_cleanup(phrase_words, "phrases")
    word_flags = stage_with_shuffle_cleanup(
        lookup_join(
            _flag_common_words(phrase_words, vocabulary), seeds, ["word"], "left"
        ),
        "words",
    )
    # A single word with no cue is a name only if it is a seed or is classified as one elsewhere.
    phrase_words = lookup_join(phrase_words, word_flags, ["word"])
    is_candidate = (
        (F.col("n_words") > 1) | (F.col("cue") > PLAIN) | F.isnotnull("seeded")
    )
    phrase_words = stage_with_shuffle_cleanup(
        phrase_words.filter(is_candidate), "phrases"
    )
    given_names = seeds.select("word")

    for _ in range(_ROUNDS):
        flagged = lookup_join(
            phrase_words, given_names.withColumn("known", F.lit(True)), ["word"], "left"
        )
        is_known = F.isnotnull("known") | F.isnotnull("seeded")
        votes = stage_with_shuffle_cleanup(
            _compute_votes(flagged.withColumn("known", is_known)), "votes"
        )
        names = stage_with_shuffle_cleanup(_aggregate_votes(votes), "names")
        given_names = names.filter(F.col("kind") == "given_name").select("word")
    return NameTable(names, votes.select("phrase", "word"))


def _phrase_id() -> Column:
    return F.xxhash64(*_PHRASE_KEY)


def _flag_common_words(phrase_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Flag whether each ``word`` is common (``ordinary``) and often lowercase (``lower``)."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    cue = F.col("cue")
    starts_sentence = F.col("opens") & (F.col("at") == 0)
    is_sentence_opener = F.bool_and(starts_sentence) & (
        F.count_if(F.col("n_words") > 2) > 2
    )
    word_stats = phrase_words.groupBy("word").agg(
        count_where((cue >= PLAIN) & ~starts_sentence).alias("n_inside"),
        (
            is_sentence_opener | (count_where(cue == THING) > count_where(cue >= PLAIN))
        ).alias("unlikely"),
    )
    often_lowercase = 2 * F.coalesce("n_lower", F.lit(0)) > F.col("n_inside")
    joined = word_stats.join(vocabulary.filter(F.col("n_lower") > 0), "word", "left")
    return joined.select(
        "word",
        often_lowercase.alias("lower"),
        (F.col("unlikely") | often_lowercase).alias("ordinary"),
    )


def _compute_votes(phrase_words: DataFrame) -> DataFrame:
    """Return one row per word of each name, with its weighted ``given`` and ``gender`` votes."""
    cue, name = F.col("cue"), F.col("name")
    word_features = F.struct("at", "word", "lower", "ordinary", "known", "seeded")

    def can_start_name(word: Column) -> Column:
        return (cue == TITLED) | word["known"] | ((cue >= PLAIN) & ~word["ordinary"])

    first_word = F.col("first")
    has_next_word = F.size("parts") - first_word["at"] > 1
    has_pronoun = (F.col("gender") != UNKNOWN) & has_next_word
    # Accept a full name that starts with a seed, however often it also appears in lowercase.
    is_seeded_full_name = (
        first_word["seeded"].isNotNull() & has_next_word & (cue >= PLAIN)
    )
    is_confident = (
        (cue == TITLED)
        | is_seeded_full_name
        | (first_word["known"] & ~first_word["ordinary"])
    )

    def is_name_part(word: Column) -> Column:
        is_trusted = ((cue >= PLAIN) | ~word["lower"]) & (
            is_confident | has_pronoun | word["known"]
        )
        return (word["at"] >= first_word["at"]) & (is_trusted | ~word["ordinary"])

    n_signals = sum(
        signal.cast("int")
        for signal in (has_pronoun, first_word["known"], cue == INTRODUCED)
    )
    n_uncommon = F.size(F.filter(name, lambda word: ~word["ordinary"]))
    names = (
        phrase_words.groupBy("phrase", "cue", "gender", "count")
        .agg(F.sort_array(F.collect_list(word_features)).alias("parts"))
        .withColumn("first", F.get(F.filter("parts", can_start_name), 0))
        .withColumn("name", F.filter("parts", is_name_part))
        .filter(
            is_confident
            | ((n_uncommon > 0) & (n_uncommon + n_signals >= _ENOUGH_EVIDENCE))
        )
    )

    # Middle and standalone words are ambiguous, so a full name's first and last words weigh more.
    position = F.col("place")
    last_position = F.size(name) - 1
    likely_given = F.when(last_position == 0, cue != TITLED).otherwise(
        2 * position < last_position
    )
    given_vote = F.when(likely_given, 1).otherwise(-1) * F.when(
        (last_position > 0) & position.isin(0, last_position), 4
    ).otherwise(1)
    gender_vote = F.col("gender") * F.when(cue == TITLED, 4).otherwise(1)
    return names.select("*", F.posexplode(name).alias("place", "part")).select(
        "phrase",
        *(f"part.{field}" for field in ("word", "ordinary", "seeded")),
        (given_vote * F.col("count")).alias("given"),
        (gender_vote * F.col("count")).alias("gender"),
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    is_given = F.isnotnull("seeded") | (F.sum("given") > 0)
    suffix_genders = (
        F.when(F.col("word").rlike(pattern), label)
        for label, pattern in _GENDER_SUFFIX_PATTERNS.items()
    )
    voted_gender = F.nullif(F.signum(F.sum("gender")).cast("int"), F.lit(UNKNOWN))
    gender = F.coalesce(
        F.when(is_given, F.coalesce("seeded", voted_gender, *suffix_genders)),
        F.lit(UNKNOWN),
    )
    kind = F.when(is_given, "given_name").otherwise("surname")
    votes_by_word = votes.groupBy("word", "ordinary", "seeded")
    return votes_by_word.agg(kind.alias("kind"), gender.alias("gender")).drop("seeded")
