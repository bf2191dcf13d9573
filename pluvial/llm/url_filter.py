"""Judge web pages by their address: by rules first, then by what is known of their host.

A host's reputation is the share of its pages that read like documents labelled as
poor. Few pages say little, so the share is drawn towards that of the registered
domain, which in turn leans on its suffix. How strongly follows from how much hosts and
domains really differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: Verdict, host and path; a rule holds for all subdomains, and the longest one that fits decides.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Suffixes of two labels, under which a registered domain has three.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
#: Hosts are blocked when more of their pages are poor than this, with a certainty of 95 %.
MOST_POOR = 0.5
CERTAINTY = 1.645
#: Copies of each blocked host, so that the pages of a very large one are judged in many tasks.
SPREAD = 32


def plain_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty where it is null or has no ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))


def ruled(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule = F.when(fits, domain + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def looks(text: Column) -> list[Column]:
    """How a text looks, in two coarse grades: rare symbols among its characters, and new ones among its words."""
    words = F.split(text, r"\s+")
    symbols = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s.,;:'\"()-]+", "")) / F.length(text)
    return [F.least(F.ceil(symbols * 50), F.lit(10)).cast("int").alias("symbols"),
            F.floor(F.size(F.array_distinct(words)) * 10 / F.size(words)).cast("int").alias("variety")]


def visible_text(html: Column) -> Column:
    """The text of a page without tags, scripts, menus and footers."""
    bare = F.regexp_replace(html, r"(?is)<(script|style|head|nav|footer)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.btrim(F.replace(bare, F.lit("&amp;"), F.lit("&")))


def poor_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages with a text, and whether most labelled documents of the same look are of poor quality (``poor`` 0 or 1)."""
    marks = docs.where(F.length("text") > 0).select("doc_id", *looks(F.col("text")))
    known = (marks.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
             .groupBy("symbols", "variety").agg(F.avg(1 - F.col("quality")).alias("share")))
    seen = (pages.select(address(F.col("url"))[0].alias("host"), visible_text(F.col("html")).alias("text"))
            .where(F.length("text") > 0).select("host", *looks(F.col("text"))))
    # At most 121 looks are known.
    return seen.join(F.broadcast(known), ["symbols", "variety"]).select(
        "host", F.when(F.col("share") > 0.5, 1).otherwise(0).alias("poor"))


def worth(groups: DataFrame, expected: str) -> float:
    """How many pages the ``expected`` share of poor pages is worth beside a group's own ``n``.

    From the beta-binomial model: the more the groups differ beyond chance, the
    less their expectation counts.
    """
    n, share = F.col("n"), F.col(expected)
    chance = share * (1 - share)
    beyond, possible = groups.agg(F.sum((F.col("poor") - n * share) ** 2 - n * chance), F.sum(n * (n - 1) * chance)).first()
    return 1 / min(max((beyond or 0) / (possible or 1), 1e-4), 0.9) - 1


def share_of_others(parent: str, prior: Column, weight: float) -> Column:
    """The parent's share of poor pages without this group's own ones, drawn towards ``prior``."""
    return (F.col(f"{parent}.poor") - F.col("poor") + weight * prior) / (F.col(f"{parent}.n") - F.col("n") + weight)


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """For each ``host`` in ``outcomes`` its expected share of poor pages and the lower bound of that share.

    ``outcomes`` has a row per labelled page: ``host`` and ``poor``, 0 or 1.
    """
    bare = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), r":\d*$|\.$", "")
    parts = F.split("bare", r"\.")
    last_two = F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2), ".")
    suffix_size = F.when(last_two.isin(*LONG_SUFFIXES), 2).otherwise(1)

    def tail(size: Column) -> Column:
        return F.array_join(F.slice(parts, -F.least(F.size(parts), size), size), ".")

    hosts = saved(outcomes.where("host != ''").groupBy("host").agg(F.count("*").alias("n"), F.sum("poor").alias("poor"))
                  .withColumn("bare", bare).withColumn("suffix", tail(suffix_size)).withColumn("domain", tail(suffix_size + 1))
                  .drop("bare"), "host-outcomes")
    sums = [F.sum("n").alias("n"), F.sum("poor").alias("poor")]

    def as_parent(groups: DataFrame, level: str, *more: str) -> DataFrame:
        return groups.select(level, F.struct("n", "poor", *more).alias("above"))

    total, poor = hosts.agg(*sums).first()
    overall = F.lit((poor or 0) / (total or 1))
    suffixes = hosts.groupBy("suffix").agg(*sums).withColumn("expected", overall)
    domains = (hosts.groupBy("suffix", "domain").agg(*sums).join(as_parent(suffixes, "suffix"), "suffix")
               .withColumn("expected", share_of_others("above", overall, worth(suffixes, "expected"))))
    known = (hosts.join(as_parent(domains, "domain", "expected"), "domain")
             .withColumn("expected", share_of_others("above", F.col("above.expected"), worth(domains, "expected"))))
    weight = worth(known, "expected")
    share = (F.col("poor") + weight * F.col("expected")) / (F.col("n") + weight)
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return known.withColumn("share", share).select("host", "n", "share", (F.col("share") - CERTAINTY * spread).alias("at_least"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                most_poor: float = MOST_POOR) -> DataFrame:
    """``page_id``, host, path, the rule that fits and the verdict ``allow`` or ``block`` for each page.

    Where no rule fits, a page is blocked if its host surely has more than ``most_poor`` poor pages
    in ``outcomes``. Hosts without outcomes, and addresses that are null or have none, are allowed. Repeated rows
    are each judged; other columns are not read.
    """
    host, path = address(F.col("url"))
    split = pages.select("page_id", plain_lower(host).alias("host"), path.alias("path"), F.pmod(F.xxhash64("url", "page_id"), F.lit(SPREAD)).alias("copy"))
    rule, verdict = ruled(rules, F.col("host"), F.col("path"))
    bad = (host_reputations(outcomes.withColumn("host", plain_lower(F.col("host")))).where(F.col("at_least") > most_poor)
           .select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("copy"), F.lit("block").alias("known")))
    return (split.join(bad, ["host", "copy"], "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "known", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages; how poor pages look is learned from the labelled documents."""
    pages, docs, labels = (corpus_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return judge_pages(pages, poor_pages(pages, docs, labels))
