"""Verdicts on page URLs: host and path rules first, then a weighted vocabulary.

A rule such as ``example.net/en/`` names a host and the beginning of a path.
It fits that host and all of its subdomains.  The longest rule that fits
decides.  URLs without a fitting rule are judged by their words: one strict
term, or several distinct soft terms, block a URL.  Terms count only as whole
words, so ``essex`` or ``assets`` are never hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.batches import map_batches

ALLOW, BLOCK = "allow", "block"

# Host and path rules with their verdicts.
RULES = [
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
]

# One of these words is enough to block a URL.
STRICT_TERMS = [
    "porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "sexcam", "milf", "escorts", "warez", "keygen",
    "phishing", "malware",
]

# Of these words several distinct ones are needed.
SOFT_TERMS = [
    "adult", "sex", "nude", "casino", "poker", "betting", "jackpot", "slots", "viagra", "cialis", "pills", "torrent",
    "crack", "serial", "cheap", "replica", "loan", "payday", "escort", "dating", "webcam", "lottery", "bonus", "free",
]

SOFT_HITS_TO_BLOCK = 2

_AFTER_SCHEME = re.compile(r"([^/?#]*)([^?#]*)", re.S)
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of ``url``; both empty for null and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = _AFTER_SCHEME.match(rest).groups()
    return host.translate(_ASCII_LOWER), path


def index_rules(rules: Iterable[tuple[str, str]]) -> dict[str, list[tuple[str, str, str]]]:
    """Rules by host, as (path beginning, rule, verdict), longest first; a block wins over an equal allow."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))
    for found in by_host.values():
        found.sort(key=lambda r: (-len(r[1]), r[2] != BLOCK))
    return by_host


def fitting_rule(host: str, path: str, by_host: dict[str, list[tuple[str, str, str]]]) -> tuple[str, str] | None:
    """The longest rule (and its verdict) that fits ``host`` or a parent domain and the beginning of ``path``."""
    best = None
    while host:
        for start, rule, verdict in by_host.get(host, ()):
            if path.startswith(start):
                if best is None or len(rule) > len(best[0]):
                    best = (rule, verdict)
                break
        host = host.partition(".")[2]
    return best


def vocabulary(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    """Automaton over all terms; a term in both lists is strict."""
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def count_terms(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Number of distinct strict and distinct soft terms that stand in ``url`` as whole words."""
    strict, soft = set(), set()
    text = url.lower()
    for end, (term, is_strict) in automaton.iter(text) if len(automaton) else ():
        before, after = end - len(term), end + 1
        if (before < 0 or not text[before].isalnum()) and (after >= len(text) or not text[after].isalnum()):
            (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Iterable[tuple[str, str]] = tuple(RULES), strict: Iterable[str] = tuple(STRICT_TERMS),
               soft: Iterable[str] = tuple(SOFT_TERMS), soft_hits: int = SOFT_HITS_TO_BLOCK) -> DataFrame:
    """One verdict per row: ``page_id, host, path, rule, verdict, strict_hits, soft_hits``.

    Other columns are ignored, whatever their names.  A null or empty URL has
    no host, no rule and no hits, so it is allowed; repeated rows are judged
    one by one.  The work is one pass without a shuffle.
    """
    by_host, strict, soft = index_rules(rules), list(strict), list(soft)
    automaton = vocabulary(strict, soft)

    def judge(batch: pa.RecordBatch) -> list:
        rows = []
        for url in batch.column("url").to_pylist():
            host, path = split_url(url)
            hits = count_terms(url or "", automaton)
            rule, verdict = fitting_rule(host, path, by_host) or (
                None, BLOCK if hits[0] or hits[1] >= soft_hits else ALLOW)
            rows.append((host, path, rule, verdict, *hits))
        return [batch.column("page_id"), *(zip(*rows) if rows else [[]] * 6)]

    keyed = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"))
    return map_batches(keyed, "page_id long, host string, path string, rule string, verdict string, "
                              "strict_hits int, soft_hits int", judge)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
