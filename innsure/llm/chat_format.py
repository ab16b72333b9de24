"""Formats conversations as training text that can be parsed back into the same turns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn`, its role, `role_end`, its text, `turn_end`.

    The three strings must differ, and the first character of each must not occur again in it;
    then the first `role_end` and `turn_end` behind a turn's start are the turn's own, once
    its role and text hold none.
    """

    turn: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(F.lit(self.turn), role, F.lit(self.role_end), text, F.lit(self.turn_end))

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of each control string, also of those
        that already have some there, so that `unescape` gives the text back."""
        for c in (self.turn, self.role_end, self.turn_end):
            text = F.regexp_replace(text, f"{re.escape(c[0])}(\\\\*){re.escape(c[1:])}", f"{re.escape(c[0])}\\\\$1{c[1:]}")
        return text

    def unescape(self, text: Column) -> Column:
        for c in (self.turn, self.role_end, self.turn_end):
            text = F.regexp_replace(text, f"{re.escape(c[0])}\\\\(\\\\*){re.escape(c[1:])}", f"{re.escape(c[0])}$1{c[1:]}")
        return text

    def parse(self, formatted: Column) -> Column:
        """The turns of formatted text, as an array of (role, text)."""

        def turn(part: Column) -> Column:
            head = F.substring_index(part, self.role_end, 1)
            return F.struct(
                self.unescape(F.substr(head, F.lit(len(self.turn) + 1))).alias("role"),
                self.unescape(F.substr(part, F.length(head) + len(self.role_end) + 1)).alias("text"),
            )

        parts = F.split(formatted, re.escape(self.turn_end), -1)
        return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant",
) -> DataFrame:
    """Format each conversation, its rows ordered by turn.

    Each turn is first rendered as it is and parsed back; where the parser finds anything but
    the source, the turn's control strings are escaped. One row per conversation: the key,
    `formatted`, `loss_spans` (start and end, in characters of `formatted`, of the texts by
    role `learn`) and `same`, whether parsing `formatted` gives the source's turns.

    NULL roles and texts count as empty. Rows with the same turn are ordered by role and text,
    repeated rows stay, and a NULL turn comes first. Rows with a NULL key form a conversation.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    source = F.struct("role", "text")
    clean = template.parse(template.render(F.col("role"), F.col("text"))) == F.array(source)
    rows = rows.withColumn("clean", clean).select(
        "key", "turn", "role", "text",
        F.when(F.col("clean"), F.col("role")).otherwise(template.escape(F.col("role"))).alias("safe_role"),
        F.when(F.col("clean"), F.col("text")).otherwise(template.escape(F.col("text"))).alias("safe_text"),
    )
    rendered = template.render(F.col("safe_role"), F.col("safe_text"))
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    rows = rows.withColumn("rendered", rendered).select(
        "key", "role", "text", "rendered", F.row_number().over(order).alias("at"), F.length("safe_text").alias("chars"),
        F.sum(F.length("rendered").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    text_end = F.col("end") - len(template.turn_end)
    span = F.when(F.col("role") == learn, F.struct((text_end - F.col("chars")).alias("start"), text_end.alias("end")))
    found = rows.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("at", "rendered", source.alias("source"), span.alias("span")))).alias("rows")
    )
    found = found.select(
        "key", F.array_join(F.col("rows.rendered"), "").alias("formatted"),
        F.array_compact(F.col("rows.span")).alias("loss_spans"), F.col("rows.source").alias("source"),
    )
    same = template.parse(F.col("formatted")) == F.col("source")
    return found.select(F.col("key").alias(key), "formatted", "loss_spans", same.alias("same"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text gives back.

    Per conversation: its turns and their digest, the characters and digest of the text that
    is learned from, and the length of the formatted text.
    """
    template = ChatTemplate()
    found = format_conversations(turns, template).withColumn("turns", template.parse(F.col("formatted")))
    learned = F.transform("loss_spans", lambda s: template.unescape(F.substr("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    found = found.withColumn("learned", F.array_join(learned, ""))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "same",
    )
