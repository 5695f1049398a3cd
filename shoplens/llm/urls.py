"""Judging pages by their address: host rules first, then a weighted vocabulary.

A rule names a host and the start of a path; the longest fitting rule decides.
For the rest an Aho-Corasick automaton finds vocabulary terms that stand as
whole words in the address.  One strict term, or several different soft ones,
block the page.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shoplens.llm.columns import ASCII_UPPER, ascii_lower, task_column

# Terms that mark adult, gambling, drug and advertising addresses on their own.
STRICT_TERMS = (
    "adult", "bdsm", "camgirl", "camgirls", "casino", "casinos", "erotic", "escort", "escorts", "fetish",
    "hardcore", "hentai", "milf", "nude", "nudes", "porn", "porno", "pornstar", "sex", "sexcam", "slots",
    "slut", "viagra", "cialis", "warez", "xxx",
)
# Terms that are common in such addresses and harmless alone.
SOFT_TERMS = (
    "ad", "ads", "adserver", "banner", "bet", "bets", "betting", "bonus", "buy", "cheap", "click", "crack",
    "dating", "deals", "discount", "drugs", "free", "girls", "hot", "jackpot", "keygen", "loan", "loans",
    "meds", "pharmacy", "pills", "poker", "popup", "prize", "promo", "rx", "sexy", "spam", "torrent", "track",
    "tracker", "tracking", "win", "winner",
)
SOFT_LIMIT = 2

HITS = StructType([StructField("strict", IntegerType()), StructField("soft", IntegerType())])


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ASCII_UPPER, ASCII_UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Collection[str]) -> Column:
    """The longest rule that fits, null if none does.

    A rule like ``example.org/news/`` fits its host and all subdomains where
    the path starts with ``/news/``.
    """
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        result = F.when(same & path.startswith(slash + rest), F.lit(rule)).otherwise(result)
    return result


def vocabulary_hits(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """How many different strict and soft terms stand in the address between non-alphanumeric characters."""

    def make() -> Callable[[pa.Array], pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        strict_terms = frozenset(strict)

        def count(url: str | None) -> dict[str, int]:
            text = ascii_lower(url or "")
            found = set()
            for last, term in automaton.iter(text):
                first = last - len(term) + 1
                if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
                    found.add(term)
            hits = len(found & strict_terms)
            return {"strict": hits, "soft": len(found) - hits}

        def apply(urls: pa.Array) -> pa.Array:
            kind = pa.struct([("strict", pa.int32()), ("soft", pa.int32())])
            return pa.array(map(count, urls.to_pylist()), kind)

        return apply

    return task_column(make, HITS)(url)


def blocked_by_vocabulary(hits: Column) -> Column:
    return (hits["strict"] >= 1) | (hits["soft"] >= SOFT_LIMIT)
