"""Judging pages by their address: rules for hosts and paths, then a weighted
vocabulary."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import read

#: One of these is enough to reject an address.
STRICT = ("casino", "porn", "porno", "xxx", "viagra", "cialis", "escort", "payday-loan", "warez", "sportsbook", "keygen", "camgirl")
#: Advertising and tracking.  They count only before an address's query, which often tells what advertisement led to a page.
ADVERTS = ("ad", "adserver", "adserving", "advert", "advertising", "affiliate", "banner", "beacon", "click", "pixel", "popunder", "popup", "promo", "sponsor", "sponsored", "telemetry", "track", "tracker", "tracking")
#: So many different ones of these are needed.
SOFT = (
    *("bet", "betting", "bingo", "blackjack", "bonus", "gambling", "jackpot", "lottery", "poker", "roulette", "slot", "spin", "wager", "win", "winner"),
    *("adult", "babe", "cam", "dating", "erotic", "fetish", "hookup", "milf", "nude", "sex", "sexy"),
    *("cheap", "free", "pharmacy", "pill", "replica", "steroid", "weightloss"),
    *("cash", "earn", "forex", "loan", "payday"),
    *("crack", "cracked", "farm", "spam", "torrent"),
    *ADVERTS,
)
SOFT_LIMIT = 2

#: Verdict, host and path of each rule.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    """Finds every term and its plural.  The plural of a strict term is soft:
    it names a subject more often than a site."""
    automaton = ahocorasick.Automaton()
    for term in (*strict, *soft):
        plural = f"{term[:-1]}ies" if term.endswith("y") else f"{term}es" if term.endswith(("s", "x")) else f"{term}s"
        automaton.add_word(plural, (plural, term, False))
    for term in (*soft, *strict):
        automaton.add_word(term, (term, term, term in strict))
    automaton.make_automaton()
    return automaton


def terms_in(url: str | None, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> tuple[set[str], set[str]]:
    """Strict and soft terms in ``url``, in the singular, that no letter or
    digit adjoins."""
    url, found = (url or "").lower(), (set(), set())
    query = url.find("?") if "?" in url else len(url)
    for end, (form, term, is_strict) in _automaton(strict, soft).iter(url):
        around = url[end - len(form) : end - len(form) + 1] if end >= len(form) else ""
        if not around.isalnum() and not url[end + 1 : end + 2].isalnum() and (end < query or term not in ADVERTS):
            found[0 if is_strict else 1].add(term)
    return found


def judged(pages: DataFrame, url: str = "url", rules=RULES, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides: its host is the page's or a parent
    domain of it, and its path begins the page's.  Without one the vocabulary
    blocks an address with a strict term or ``soft_limit`` different soft
    ones.  Null addresses, and those without ``://``, have an empty host and
    path; a null address is allowed."""

    @F.arrow_udf("boolean")
    def rejected(urls: pa.Array) -> pa.Array:
        found = [terms_in(u.as_py(), strict, soft) for u in urls]
        return pa.array([bool(hard) or len(mild) >= soft_limit for hard, mild in found], pa.bool_())

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(whole, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = pages.withColumns({"host": host, "path": F.regexp_extract(whole, parts, 2)})
    rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(path)
        rule = F.when(fits, F.struct(F.lit(domain + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rule)
    rows = rows.withColumns({"_rule": rule, "_rejected": rejected(F.col(url))})
    own = F.when(F.col("_rejected"), "block").otherwise("allow")
    return rows.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own)}).drop("_rule", "_rejected")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    return judged(read(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
