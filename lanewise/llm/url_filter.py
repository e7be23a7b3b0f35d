"""Classify pages by URL using site rules, falling back to weighted keyword matching."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    translate,
    when,
)

from lanewise.functions.lists import array_literal
from lanewise.llm.tasks import Columns, map_column

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match indicates a gambling, adult, pharma spam or piracy site.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are harmless alone but in combination indicate such sites, spam or trackers.
SOFT_TERMS = tuple("""
    ads adult bet bets betting bonus cheap crack escort farm free jackpot loans nude payday pills
    poker replica sex slots spam torrent track webcam win
    """.split())
SOFT_HITS_TO_BLOCK = 2

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class UrlVocabulary:
    """Weighted blocklist: strict terms have weight 1 and soft terms ``1 / soft_hits``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_hits: int = SOFT_HITS_TO_BLOCK

    def __post_init__(self) -> None:
        terms = [*self.strict, *self.soft]
        if self.soft_hits < 1 or not terms or not all(map(_normalize_text, terms)):
            raise ValueError(
                "a vocabulary needs terms, none of them blank, and soft_hits >= 1"
            )

    def hits(self, url: str) -> tuple[list[str], list[str]]:
        """Return the distinct strict and soft terms found in ``url`` with no adjacent letter."""
        text = f" {_normalize_text(unquote(url))} "
        strict = set()
        soft = set()
        for end_index, (term, is_strict) in self._automaton.iter(text):
            if (
                not text[end_index - len(term)].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                (strict if is_strict else soft).add(term)
        return sorted(strict), sorted(soft)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for terms, is_strict in ((self.soft, False), (self.strict, True)):
            for term in map(_normalize_text, terms):
                automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: UrlVocabulary | None = None,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Assign each ``url`` an allow or block ``verdict`` without a shuffle.

    ``rules`` maps sites such as ``example.org/es/`` to a verdict. A rule matches URLs on its host
    or any subdomain that start with its path prefix. The longest matching rule applies, with ties
    broken by the longer host. If no rule matches, a URL is blocked when its total term weight is
    at least 1. Terms are matched case-insensitively against the full percent-decoded URL, allowing
    any punctuation between their words. Returns the ``keep`` columns, then ``host``, ``path``,
    ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``weight``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to
    ``?`` or ``#``. Both are empty if ``://`` is missing. Null URLs get the allow verdict. Rows are
    classified independently, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = vocabulary or UrlVocabulary()

    def match_terms(chunk: pa.Table) -> Columns:
        urls = chunk["url"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        hits = [vocabulary.hits(url.decode(errors="replace")) for url in urls]
        strict, soft = map(list, zip(*hits, strict=True))
        return {"url": chunk["url"], "strict_terms": strict, "soft_terms": soft}

    output_schema = "url string, strict_terms array<string>, soft_terms array<string>"
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    derived_columns = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "weight": size("strict_terms") + size("soft_terms") / vocabulary.soft_hits,
    }
    term_verdict = when(col("weight") >= 1, BLOCK).otherwise(ALLOW)
    classified = (
        map_column(pages, "url", match_terms, output_schema, keep)
        .withColumns(derived_columns)
        .withColumn("rule", _first_matching_rule(rules or {}))
        .withColumns(
            {
                "rule": col("rule.site"),
                "verdict": coalesce("rule.verdict", term_verdict),
            }
        )
    )
    output_columns = [
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "weight",
    ]
    return classified.select(*dict.fromkeys([*keep, *output_columns]))


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    entries = []
    for site, verdict in rules.items():
        host, slash, path = site.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a rule: {verdict} {site}")
        entries.append(
            dict(site=site, verdict=verdict, host=f".{host.lower()}", path=slash + path)
        )
    entries.sort(
        key=lambda entry: (len(entry["site"]), len(entry["host"])), reverse=True
    )
    rules_schema = (
        "array<struct<site: string, verdict: string, host: string, path: string>>"
    )
    host, path = concat(lit("."), "host"), col("path")

    def matches_url(rule: Column) -> Column:
        return host.endswith(rule["host"]) & path.startswith(rule["path"])

    return get(F.filter(array_literal(entries, rules_schema), matches_url), 0)


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.lower()).strip()
