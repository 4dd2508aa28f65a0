"""Judging web addresses by site rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these in an address rejects it; those of :data:`PREFIX` letters and more also where a longer word begins with them.
STRICT_TERMS = ("porn", "porno", "pornhub", "pornstar", "porntube", "xxx", "xnxx", "xvideos", "xhamster", "hentai", "camgirl", "escorts", "onlyfans",
                "sexcam", "sexchat", "sexshop", "viagra", "cialis", "warez", "nutten", "putas")
PREFIX = 5
#: Each of these may be harmless; several different ones reject an address.
SOFT_TERMS = ("ad", "adult", "bet", "betting", "casino", "crack", "dating", "erotic", "escort", "gambling", "keygen", "loan", "naked",
              "nude", "pharmacy", "pill", "poker", "sexy", "slot", "spam", "torrent",
              "erotik", "glücksspiel", "kasino", "kredit", "nackt", "wetten",                     # German
              "apuesta", "desnuda", "erotico", "farmacia", "prestamo", "tragamonedas",            # Spanish
              "crédit", "érotique", "machine-a-sous", "nue", "paris-sportif", "pharmacie")        # French
#: Everyday words, which say something only beside another term, as in ``cheap-pills``.
EVERYDAY_TERMS = ("bonus", "buy", "cheap", "discount", "farm", "free", "hot", "link", "sex", "teen", "track", "tracker",
                  "win", "x", "billig", "gratis", "gratuit")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: the host in lower case (A-Z), both empty without ``://``."""
    after = F.locate("://", url) + 3
    rest = F.coalesce(F.when(after > 3, url.substr(after, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (address such as ``example.com/en/``, verdict) that fits, as a struct, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  For a short list of rules; each is one comparison in the plan.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(on_host & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def count_terms(strict: tuple[str, ...], soft: tuple[str, ...], everyday: tuple[str, ...] = ()):
    """A function of an address that counts its distinct strict and soft terms.

    One pass of an Aho-Corasick automaton finds all terms.  A soft term counts
    where no letter or digit touches it but a plural s, so ``cheap-pills`` holds
    two and ``essex`` none; long strict ones may also begin a word.  An everyday term counts as a soft one where a single character other
    than ``/`` parts it from a strict or soft term.  Percent escapes are decoded
    first; null has no terms.
    """
    def count(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for kind, words in enumerate((everyday, soft, strict)):
            for term in words:
                terms.add_word(term, (term, kind))
        terms.make_automaton()
        for batch in urls:
            rows = []
            for url in batch:
                text = unquote(url or "").lower()
                hits = []
                for last, (term, kind) in terms.iter(text):
                    start, end = last - len(term) + 1, last + 1
                    end += text[end:end + 1] == "s" and not text[end + 1:end + 2].isalnum()
                    if not text[max(0, start - 1):start].isalnum() and (not text[end:end + 1].isalnum() or kind == 2 and len(term) >= PREFIX):
                        hits.append((start, end, term, kind))
                # Places one character before and after each telling term.
                near = {at for start, end, _, kind in hits if kind
                        for at, gap in ((start - 1, start - 1), (end + 1, end)) if text[gap:gap + 1] != "/"}
                found = {(term, kind) for start, end, term, kind in hits if kind or start in near or end in near}
                n_strict = sum(kind == 2 for _, kind in found)
                rows.append((n_strict, len(found) - n_strict))
            yield pd.DataFrame(rows, columns=["strict", "soft"])

    return F.pandas_udf(count, "strict int, soft int")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = (), strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2,
               everyday: tuple[str, ...] = EVERYDAY_TERMS) -> DataFrame:
    """Allow or block every address in column ``url``.

    The longest fitting rule decides; where none fits, one strict term or
    ``soft_limit`` different soft terms anywhere in the address block; what
    follows ``?`` often picks the page's content.  Everyday terms count beside
    others only.  Returns the columns of ``pages`` (less any named like the new ones) and ``host``, ``path``, ``rule``,
    ``verdict``, ``strict_hits`` and ``soft_hits``.  A null, empty or malformed
    address has an empty host and path, no rule and no terms, and is allowed.
    """
    own = ["host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
    host, path = url_parts(F.col("url"))
    judged = pages.drop(*own).withColumns({"host": host, "path": path})
    judged = judged.withColumns({"_rule": longest_rule(F.col("host"), F.col("path"), list(rules)),
                                 "_terms": count_terms(strict, soft, everyday)(F.when(F.col("host") != "", F.col("url")))})
    by_terms = F.when((F.col("_terms.strict") > 0) | (F.col("_terms.soft") >= soft_limit), "block").otherwise("allow")
    return judged.select(*judged.drop("_rule", "_terms").columns, F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", by_terms).alias("verdict"),
                         F.col("_terms.strict").alias("strict_hits"), F.col("_terms.soft").alias("soft_hits"))
