"""URL filtering by rules and by the reputation of hosts.

Rules come first; where none fits, the record of the host decides. A host with few
pages says little by itself, so its share of bad pages is shrunk towards that of
its registered domain, which is shrunk towards its suffix, and that towards all
pages (beta-binomial priors). How strongly is estimated from how much the members
of each level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host and path start of each rule, and its verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

# Suffixes of several names under which registries of these countries sell domains, as
# in the ICANN part of the Public Suffix List; other suffixes count as one name.
SECOND_LEVELS = {
    "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or", "au": "asn com edu gov id net org", "bd": "ac com edu gov mil net org",
    "br": "adv art blog com eco edu eng gov ind inf jus leg med mil net org pro tv", "cn": "ac com edu gov mil net org", "co": "com edu gov mil net nom org",
    "cy": "ac com gov net org", "ec": "com edu fin gob gov info med mil net org pro", "eg": "com edu eun gov mil name net org sci", "es": "com edu gob nom org",
    "fr": "asso com gouv nom prd tm", "gr": "com edu gov net org", "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res", "it": "edu gov", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go info me mobi ne or sc", "kr": "ac co es go hs kg mil ms ne or pe re sc", "lk": "ac com edu gov net org sch", "ma": "ac co gov net org press",
    "mx": "com edu gob net org", "my": "com edu gov mil name net org", "ng": "com edu gov i mil mobi name net org sch", "np": "com edu gov mil net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school", "pe": "com edu gob mil net nom org", "ph": "com edu gov i mil net ngo org",
    "pk": "com edu gov net org", "pl": "com edu gov info net org", "pt": "com edu gov int net nome org publ", "ro": "com info nom org store www",
    "sa": "com edu gov med net org pub sch", "sg": "com edu gov net org", "th": "ac co go in mi net or", "tr": "av bel biz com dr edu gen gov info k12 kep mil name net org pol tel tv web",
    "tw": "com edu gov idv mil net org", "tz": "ac co go me mil ne or sc", "ua": "com edu gov in net org", "ug": "ac co com go ne or org sc",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub mil net org", "ve": "co com edu gob gov info mil net org web",
    "vn": "ac biz com edu gov health info int name net org pro", "za": "ac co edu gov law mil net nom org school web",
}


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The suffix of a host and its registered domain, which has one name more; a host that is a suffix is its own domain."""
    last_two = F.substring_index(host, ".", -2)
    double = last_two.isin([f"{name}.{country}" for country, names in SECOND_LEVELS.items() for name in names.split()])
    return F.when(double, last_two).otherwise(F.substring_index(host, ".", -1)), F.when(double, F.substring_index(host, ".", -3)).otherwise(last_two)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for null and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``; else null."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def bad_page(html: Column, most: float = 0.1) -> Column:
    """Whether over ``most`` of a page's words end in a run of three symbols or in ``!!``, as junk text does."""
    words = F.regexp_count(html, F.lit(r"\s+"))
    return F.coalesce(F.regexp_count(html, F.lit(r"\*{3}|\${3}|%{3}|#{3}|&{3}|(?:&amp;){3}|!!")) > most * words, F.lit(False))


def _strength(level: DataFrame) -> float:
    """How many pages the prior of a level's members is worth, by the method of moments.

    The more the members' shares of bad pages differ beyond chance, the weaker
    the prior. One row comes to the driver.
    """
    spread = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-6))
    row = level.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2) / spread).alias("seen"),
                    F.count("*").alias("members"), F.sum(F.col("n") - 1).alias("more")).first()
    alike = ((row["seen"] or 0) - row["members"]) / row["more"] if row["more"] else 0
    return 1 / min(max(alike, 1e-3), 0.5) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and its ``deviation``: the posterior of each host's share of bad pages.

    ``outcomes``: ``host`` and ``bad`` (boolean) for each labelled page; rows with a
    null are left out. See ``suffix_and_domain`` for the levels above the host.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = saved(outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
                  .withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    level, parent = None, None
    for name in ("suffix", "domain", "host"):
        own = hosts.groupBy(*dict.fromkeys([name, *([parent] if parent else [])])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if parent:
            own = own.join(level.select(parent, "share"), parent).withColumnRenamed("share", "mean")
        else:
            own = own.withColumn("mean", F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2)))
        own = saved(own, f"{name}-outcomes")
        strength = _strength(own)
        level = own.withColumn("share", (F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)).withColumn(
            "deviation", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1)))
        parent = name
    return level.select("host", F.col("share").alias("bad_share"), "deviation")


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES, most: float = 0.3, deviations: float = 1.645) -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` and the ``verdict`` for each row of ``pages``.

    Without a rule a host is blocked if its share of bad pages is above ``most``
    even at the posterior's lower bound, and allowed otherwise, also where nothing
    is known about it. See ``host_and_path`` for null and odd URLs.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = host_reputation(outcomes).where(F.col("bad_share") - deviations * F.col("deviation") > most).select("host", F.lit("block").alias("_by_host"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    return found.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce(by_rule, "_by_host", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's URL; pages with junk text count against their host."""
    pages = read_table(spark, root, "pages")
    return judged_urls(pages, pages.select(host_and_path(F.col("url"))[0].alias("host"), bad_page(F.col("html")).alias("bad")))
