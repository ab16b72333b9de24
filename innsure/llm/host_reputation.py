"""Judges pages by fixed address rules and by what is known of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Host and path start, and what becomes of the pages below it.
Rule = tuple[str, str]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Strength of a prior, in pages, that labels may give; it keeps the variance estimate sane.
STRENGTH = (1.0, 1000.0)
#: Common suffixes of several labels under which domains are registered, by country.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "bd": "com edu gov net org", "br": "com edu gov net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "cy": "com net org", "eg": "com edu gov net org",
    "hk": "com edu gov idv net org", "id": "ac co go or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "np": "com edu gov net org", "nz": "ac co geek govt maori net org school",
    "pe": "com edu gob net org", "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov net org",
    "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "com edu gov net org",
    "tw": "com edu gov idv net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub net org", "ve": "co com edu gob net org", "vn": "ac com edu gov net org", "za": "ac co gov net org web",
}.items() for kind in kinds.split())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is NULL or has no `://`."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, ADDRESS, 1), CAPITALS, SMALL), F.regexp_extract(url, ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does.

    A rule such as `example.com/en/` fits its host and all subdomains where the path starts
    with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for address, then in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = address.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, address).otherwise(rule), F.when(fits, then).otherwise(verdict)
    return rule, verdict


def domain_and_suffix(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """A host's registered domain and the suffix below which it is registered: the longest of
    `suffixes` that fits, or else the last label. The domain has one label more."""
    by_labels: dict[int, list[str]] = {}
    for s in suffixes:
        by_labels.setdefault(s.count(".") + 1, []).append(s.lower())
    last = lambda n: F.substring_index(host, ".", -n)
    domain, suffix = last(2), last(1)
    for n, known in sorted(by_labels.items()):
        fits = last(n).isin(known)
        domain, suffix = F.when(fits, last(n + 1)).otherwise(domain), F.when(fits, last(n)).otherwise(suffix)
    return domain, suffix


def _with_prior(groups: DataFrame, mean: str) -> DataFrame:
    """Add `strength`, how many pages the prior `mean` is worth for these groups.

    By the method of moments for beta-binomial counts: the more the groups' shares differ
    beyond chance, the weaker the prior.
    """
    p, n, x = F.col(mean), F.col("n"), F.col("good")
    chance = F.sum(p * (1 - p))
    # Beyond chance: the sum of n (x/n - p)^2 would be that of p (1 - p).
    beyond = (F.sum(F.when(n > 0, (x - n * p) ** 2 / n)) - F.sum(F.when(n > 0, p * (1 - p)))) / F.sum(F.when(n > 0, p * (1 - p) * (n - 1)))
    low, high = STRENGTH
    found = groups.agg(F.when(chance > 0, F.greatest(F.lit(low), F.least(F.lit(high), 1 / F.greatest(beyond, F.lit(1e-6)) - 1))).alias("strength"))
    return groups.crossJoin(F.broadcast(found.select(F.coalesce("strength", F.lit(high)).alias("strength"))))


def host_reputations(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior share of good pages of every host.

    `outcomes` has `host`, `n` (labelled pages) and `good` (those labelled good), with any
    number of rows per host. Each host's share is shrunk towards that of its registered
    domain, which is shrunk towards its suffix, and that towards all pages. `suffixes` lists
    those of several labels, such as `co.uk`. One row per host: `host`, `good_share`, `deviation` (of the
    posterior) and `labelled`. Hosts without labelled pages have their domain's share.
    """
    hosts = outcomes.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    # One good and one bad page are added, so that the share is never 0 or 1.
    whole = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("prior"))
    posterior = (F.col("prior") * F.col("strength") + F.col("good")) / (F.col("strength") + F.col("n"))
    suffixes = _with_prior(suffixes.crossJoin(F.broadcast(whole)), "prior").select("suffix", posterior.alias("prior"))
    domains = _with_prior(domains.join(suffixes, "suffix"), "prior").select("domain", posterior.alias("prior"))
    hosts = _with_prior(hosts.join(domains, "domain"), "prior").withColumn("good_share", posterior)
    deviation = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("strength") + F.col("n") + 1))
    return hosts.select("host", "good_share", deviation.alias("deviation"), F.col("n").alias("labelled"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
    label_key: str = "page_id", good: str = "good", least_share: float = 0.5, certainty: float = 1.645,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Allow or block every page by its address.

    `outcomes` labels some pages as good (1) or bad (0); rows with a NULL label are not used.
    The longest fitting rule decides; without one, a page is blocked if even the upper bound
    of its host's share of good pages (`certainty` deviations above it) is below
    `least_share`. `suffixes` is as for `host_reputations`. One row per page: the key, `host`, `path`, `rule`, `verdict` and
    `good_share`. NULL addresses share the empty host.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    known = outcomes.where(F.col(good).isNotNull()).groupBy(F.col(label_key).alias("key")).agg(F.max(good).cast("long").alias("good"))
    counts = pages.join(known, "key", "left").groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    judged = pages.join(host_reputations(counts, suffixes), "host", "left")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    bad = F.col("good_share") + certainty * F.col("deviation") < least_share
    return judged.select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bad, "block").otherwise("allow")).alias("verdict"), "good_share",
    )
