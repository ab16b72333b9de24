"""Learns readable quality rules from labelled documents and applies them as Spark conditions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from zlib import crc32

from pyspark.sql import Column, DataFrame, functions as F

SYMBOLS = "#*$%&|<>"
#: White space that separates words: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("n_words", "word_length", "symbols_per_word", "capitals_per_word", "repeated_lines", "repeated_words")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add statistics of each whole text to `docs`, as long columns.

    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_capitals`, `n_lines` (lines
    with a word), `n_dup_lines` (lines equal to an earlier one) and `n_repeat_words` (words
    inside a run of three that occurs twice or more). All are 0 for NULL and empty texts.
    Columns of these names must not exist yet.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(body, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(spaced, " "), ""),
        "_lines": lines,
        "word_chars": _without(body, SPACES).cast("long"),
        "n_symbols": (F.length(body) - _without(body, SYMBOLS)).cast("long"),
        "n_capitals": (F.length(body) - _without(body, CAPITALS)).cast("long"),
    })
    words = F.col("_words")
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("run"), i.alias("at")))
    docs = docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": F.sort_array(runs),
    }).drop("_words", "_lines")
    ordered = F.col("_runs")
    same = lambda r, i: F.coalesce(F.get(ordered, i)["run"] == r["run"], F.lit(False))
    twice = F.filter(ordered, lambda r, i: same(r, i - 1) | same(r, i + 1))
    docs = docs.withColumn("_at", F.sort_array(F.transform(twice, lambda r: r["at"]))).drop("_runs")
    # Each repeated run adds the words that the run before it has not covered.
    at = F.col("_at")
    added = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(at, i - 1), F.lit(3))))
    total = F.aggregate(added, F.lit(0), lambda s, x: s + x).cast("long")
    # Always true; without it, a filter on the statistics would be moved below them, with all
    # of their expressions copied into it time and again.
    once = F.monotonically_increasing_id() >= 0
    return docs.withColumn("n_repeat_words", F.when(once, total)).drop("_at")


def features() -> dict[str, Column]:
    """What the rules look at, from the columns of `text_statistics`."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    values = (F.col("n_words").cast("double"), per("word_chars", "n_words"), per("n_symbols", "n_words"), per("n_capitals", "n_words"), per("n_dup_lines", "n_lines"), per("n_repeat_words", "n_words"))
    return dict(zip(FEATURES, values, strict=True))


@dataclass(frozen=True)
class Condition:
    """A feature at least (`above`) or at most a limit."""

    feature: int
    above: bool
    limit: float

    def holds(self, row: Sequence[float]) -> bool:
        value = row[self.feature]
        return value >= self.limit if self.above else value <= self.limit

    def column(self) -> Column:
        value = features()[FEATURES[self.feature]]
        return value >= self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]
#: Feature values and whether the document is bad.
Example = tuple[tuple[float, ...], bool]


def _covered(rule: Sequence[Condition], examples: list[Example]) -> list[Example]:
    return [e for e in examples if all(c.holds(e[0]) for c in rule)]


def _best_condition(examples: list[Example]) -> Condition | None:
    """The condition that gains most information on the bad examples it keeps."""
    total, bad = len(examples), sum(e[1] for e in examples)
    before = math.log2(bad / total)
    best, gain = None, 1e-9
    for f in range(len(FEATURES)):
        for above in (True, False):
            ordered = sorted(examples, key=lambda e: e[0][f], reverse=above)
            p = 0
            for k, (row, is_bad) in enumerate(ordered, 1):
                p += is_bad
                if p and (k == total or ordered[k][0][f] != row[f]):
                    found = p * (math.log2(p / k) - before)
                    if found > gain:
                        limit = row[f] if k == total else (row[f] + ordered[k][0][f]) / 2
                        best, gain = Condition(f, above, limit), found
    return best


def learn_rules(examples: list[Example], precision: float = 0.9, most: int = 12, conditions: int = 4) -> list[Rule]:
    """An ordered list of rules for bad documents, by sequential covering.

    Two of three examples grow a rule, condition by condition, until it covers no good one;
    the others prune it from its end. A rule is kept if `precision` of what it covers in all
    examples is bad; then the next one is learned from the bad examples still uncovered.
    """
    grow = [e for k, e in enumerate(examples) if k % 3]
    prune = examples[::3]
    rules: list[Rule] = []
    while len(rules) < most and any(e[1] for e in grow):
        rule: list[Condition] = []
        left = grow
        while len(rule) < conditions and not all(e[1] for e in left) and (found := _best_condition(left)):
            rule.append(found)
            left = _covered([found], left)

        def worth(n: int, rule: list[Condition] = rule) -> float:
            kept = _covered(rule[:n], prune)
            return (2 * sum(e[1] for e in kept) - len(kept)) / max(1, len(kept))

        if not rule:
            break
        pruned = tuple(rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))])
        kept = _covered(pruned, grow + prune)
        if sum(e[1] for e in kept) < max(2, precision * len(kept)):
            break
        rules.append(pruned)
        grow = [e for e in grow if not all(c.holds(e[0]) for c in pruned)]
        prune = [e for e in prune if not all(c.holds(e[0]) for c in pruned)]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that a document meets, from 1; NULL if it meets none."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(and_, (c.column() for c in rule)), F.lit(n)).otherwise(out)
    return out


def learn_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", sample: int = 4000) -> list[Rule]:
    """Learn rules from up to `sample` labelled documents, in the order of their key's hash.

    `quality` is 0 for bad and 1 for good; rows with a NULL label or text are not used. Only
    the sampled documents' statistics reach the driver.
    """
    chosen = labels.where(F.col(quality).isNotNull()).select(F.col(key).alias("key"), (F.col(quality) == 0).alias("bad")).orderBy(F.xxhash64("key"), "key", "bad").limit(sample)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = text_statistics(texts.join(F.broadcast(chosen), "key")).select("key", "bad", *[c.alias(n) for n, c in features().items() if n != "n_words"], F.col("n_words").cast("double"))
    found = sorted(rows.collect(), key=lambda r: crc32(f"{r.key} {r.bad}".encode()))
    return learn_rules([(tuple(r[n] for n in FEATURES), r.bad) for r in found])


def judge_documents(docs: DataFrame, rules: list[Rule], text: str = "text", fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Add the text statistics and three verdicts to every document.

    `base_failed`: fewer than `fewest_words` words, or over `most_repeated` percent of them
    repeated. `rule`: number of the first learned rule met. `kept`: neither of both.
    """
    judged = text_statistics(docs, text).withColumn("base_failed", (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    judged = judged.withColumn("rule", rule_number(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
