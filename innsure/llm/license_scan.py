"""Finds licence phrases and notices in documents."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Whatever is neither a digit, an ASCII letter nor beyond ASCII stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A block ends with the line that ends a sentence, or at an empty line.
BLOCK_END = r"(?<=[.!?:;])[ \t\r]*\n|\n[ \t\r]*\n"

#: Licence names whose words, standing consecutively, give a label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual licence notices: label and text.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
)
#: Words that name a licence. Short notices differ in little else.
NAMES = frozenset({"mit", "apache", "gnu", "general", "mozilla", "creative", "commons", "attribution", "cc", "nc", "sa"})


def spaced_words(text: Column) -> Column:
    """The text's lower-case words, each between single spaces; a single space if none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(" ")), BETWEEN, " ")


def _n_words(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.translate(spaced, " ", "")) - 1).cast("long")


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(spaced_words(text), " "), ""))


def phrase_places(spaced: Column, phrases: Mapping[str, str]) -> dict[str, Column]:
    """Where the phrases' words stand consecutively in `spaced_words` text.

    `n_words`, `n_base` (places), `first_word` and `last_word` (words before the first and the
    last place; NULL without one) and `base`, the distinct labels found. Phrases must not
    overlap each other.
    """
    ends = [F.contains(spaced, F.lit(f" {e} ")) for e in sorted({p.rpartition(" ")[2] for p in phrases})]
    # Each part but the first begins with a phrase. Most texts hold none: a plain search tells.
    parts = F.when(reduce(or_, ends), F.split(spaced, f" (?=(?:{'|'.join(phrases)}) )", -1)).otherwise(F.array(spaced))
    spaces = lambda c: (F.length(c) - F.length(F.translate(c, " ", ""))).cast("long")
    n_words, found = spaces(spaced) - 1, F.size(parts) > 1
    labels = F.array(*[F.when(F.contains(spaced, F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()])
    return {
        "n_words": n_words, "n_base": F.size(parts).cast("long") - 1,
        "first_word": F.when(found, spaces(parts[0])), "last_word": F.when(found, n_words - spaces(F.element_at(parts, -1))),
        "base": F.array_distinct(F.array_compact(labels)),
    }


def _noticed(docs: DataFrame, notices: Sequence[tuple[str, str]], least: float, text: str, names: Collection[str]) -> Column:
    """Label and share of every match of a block of the text with a notice.

    A set-similarity join of each text's blocks with the notices. Words are ordered by how many
    documents hold them, rarest first. A block that shares enough words with a notice must
    share one of the first few in that order, so only notices with such a word are looked at.
    From the first word that both have, the words left in either bound what they can share in
    all; what passes is counted exactly.
    """
    spark = docs.sparkSession
    wanted = spark.createDataFrame(list(notices), "label string, words string").select("label", _tokens(F.col("words")).alias("tokens")).collect()
    words = sorted({w for r in wanted for w in r.tokens})
    present = docs.select(F.explode(F.array_intersect(_tokens(F.col(text)), F.array(*map(F.lit, words)))).alias("word"))
    counts = {r.word: r.n for r in present.groupBy("word").agg(F.count("*").alias("n")).collect()}
    words.sort(key=lambda w: (counts.get(w, 0), w))
    strings = lambda values: F.array(*map(F.lit, values)).cast("array<string>")

    first, rows = set(), []
    for r in wanted:
        ordered = sorted(r.tokens, key=words.index)
        need = math.ceil(least * len(ordered) - 1e-9)
        early = ordered[: len(ordered) - need + 1]
        first.update(early)
        rows.append(F.struct(
            F.lit(r.label).alias("label"), strings(ordered).alias("ordered"), strings(early).alias("early"),
            strings([w for w in ordered if w in names]).alias("named"), F.lit(need).alias("need"),
        ))

    def known(block: Column) -> Column:
        tokens = _tokens(block)
        return F.struct(F.size(tokens).alias("n"), F.array_intersect(strings(words), tokens).alias("words"))

    def fits(block: Column, notice: Column) -> Column:
        shared = F.array_intersect(notice["ordered"], block["words"])
        left = lambda c: F.size(c) - F.array_position(c, shared[0]) + 1
        return (
            (block["n"] >= notice["need"]) & F.arrays_overlap(notice["early"], block["words"])
            & (F.least(left(block["words"]), left(notice["ordered"])) >= notice["need"])
            & (F.size(shared) >= notice["need"]) & (F.size(F.array_except(notice["named"], block["words"])) == 0)
        )

    def matches(block: Column) -> Column:
        share = lambda n: F.size(F.array_intersect(n["ordered"], block["words"])) / F.size(n["ordered"])
        return F.transform(F.filter(F.array(*rows), lambda n: fits(block, n)), lambda n: F.struct(n["label"].alias("label"), share(n).alias("share")))

    rare = "|".join(sorted(first))
    small = F.translate(text, CAPITALS, SMALL)
    blocks = F.filter(F.split(small, BLOCK_END), lambda b: b.rlike(rare))
    none = F.array().cast("array<struct<label: string, share: double>>")
    return F.when(small.rlike(rare), F.flatten(F.transform(F.transform(blocks, known), matches))).otherwise(none)


def notice_matches(docs: DataFrame, notices: Sequence[tuple[str, str]], least: float, key: str = "doc_id", text: str = "text", names: Collection[str] = ()) -> DataFrame:
    """Every block of text that holds at least the share `least` of a notice's distinct words,
    and all of its words that are in `names`: the key, `label` and `share`."""
    return docs.select(key, F.explode(_noticed(docs, notices, least, text, names)).alias("match")).select(key, "match.*")


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
    least: float = 0.8, key: str = "doc_id", text: str = "text", names: Collection[str] = NAMES,
) -> DataFrame:
    """Licences named or quoted in every whole text.

    One row per document: the key, the columns of `phrase_places`, `labels` (from phrases and
    from notices of which a block holds at least `least` and every word in `names`) and `score`, the largest such share,
    or 0. Both label columns are distinct, sorted and comma-joined. NULL texts have no words.
    Each row is judged by its own text, also if others have the same key or none.
    """
    found = docs.select(F.col(key).alias("key"), spaced_words(F.col(text)).alias("spaced"), _noticed(docs, notices, least, text, names).alias("noticed"))
    found = found.withColumns(phrase_places(F.col("spaced"), phrases)).drop("spaced")
    join = lambda c: F.array_join(F.array_sort(c), ",")
    return found.select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word",
        join("base").alias("base_labels"), join(F.array_union("base", "noticed.label")).alias("labels"),
        F.coalesce(F.array_max("noticed.share"), F.lit(0.0)).alias("score"),
    )
