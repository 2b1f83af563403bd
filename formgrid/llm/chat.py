"""Format conversations as training text with a loss mask, and parse them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANSWER]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

A special token inside a text or role is escaped with a backslash after its first character. Tokens
that already have backslashes there get one more, so escaping is reversible. All other text is
unchanged.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.replies import select_best_paths
from formgrid.llm.rows import derive_columns

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between the ROLE and TEXT tokens.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
SPECIAL_TOKENS = [
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    TEXT,
    END_ROLE,
]

_PATH_KEY = ["conv_id", "leaf_id"]


def format_chats(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Format each path from :func:`formgrid.llm.replies.select_best_paths` as one conversation.

    Returns ``conv_id``, ``leaf_id``, ``branch``, ``path_score``, the ``formatted`` text and
    ``loss_spans``, the code point ranges that cover exactly the assistant's texts.

    A null role or text is treated as empty, and an empty answer has an empty span. Texts are never
    truncated, so each path must fit in one row. See ``select_best_paths`` for the handling of ties,
    duplicate rows, null ids, extra columns and empty input.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    prefix = F.concat(F.lit(ROLE), escape_special_tokens(role), F.lit(TEXT))
    suffix = F.lit(END_ROLE)
    for name, delimiters in ROLE_DELIMITERS.items():
        prefix = F.when(role == name, delimiters[0]).otherwise(prefix)
        suffix = F.when(role == name, delimiters[1]).otherwise(suffix)

    cumulative_length = F.sum(F.length("piece")).over(
        Window.partitionBy(*_PATH_KEY).orderBy("position")
    )
    end = len(BOS_TOKEN) + cumulative_length - F.length(suffix)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    turns = F.sort_array(F.collect_list(F.struct("position", "piece")))
    return (
        select_best_paths(messages, paths_per_tree)
        .withColumn("body", escape_special_tokens(text))
        .withColumn("piece", F.concat(prefix, "body", suffix))
        .withColumn("span", F.when(role == "assistant", span))
        .groupBy(*_PATH_KEY, "branch", "path_score")
        .agg(
            F.concat(F.lit(BOS_TOKEN), F.array_join(turns["piece"], "")).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def escape_special_tokens(text: Column) -> Column:
    """Escape every special token in the text."""
    return F.regexp_replace(text, _special_token_start_pattern(), r"$0\\")


def parse_chats(chats: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding ``turns`` (role, text) and the masked ``loss_text``."""
    token_pattern = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
    escaped_token_pattern = re.compile(rf"({_special_token_start_pattern()})\\")
    role_by_prefix = {prefix: role for role, (prefix, _) in ROLE_DELIMITERS.items()}

    def unescape(text: str) -> str:
        return escaped_token_pattern.sub(r"\1", text) if "\\" in text else text

    def parse_chat(
        formatted: str, spans: list[dict]
    ) -> tuple[list[tuple[str, str]], str]:
        parts = token_pattern.split(formatted)
        turns = [
            (role_by_prefix.get(token) or unescape(before), unescape(after))
            for before, token, after in zip(parts[::2], parts[1::2], parts[2::2])
            if token in role_by_prefix or token == TEXT
        ]
        return turns, "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )

    def parse_batch(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
        result_type = pa.struct(
            [("turns", pa.list_(turn_type)), ("loss_text", pa.string())]
        )
        return pa.array(
            list(map(parse_chat, texts.to_pylist(), loss_spans.to_pylist())),
            result_type,
        )

    parse_udf = F.arrow_udf(
        parse_batch, "turns array<struct<role: string, text: string>>, loss_text string"
    )
    return derive_columns(
        chats,
        parse_udf("formatted", "loss_spans"),
        lambda parsed: {name: parsed[name] for name in ("turns", "loss_text")},
    )


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the :func:`parse_chats` output to verify an export."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parse_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "branch",
    )


def _special_token_start_pattern() -> str:
    """Build a regex that matches the first character of a special token, escaped or not."""
    return "|".join(
        rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
        for token in SPECIAL_TOKENS
    )
