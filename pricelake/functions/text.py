"""Text rules: currency codes, slugs and keyword patterns."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency spellings that are not three letters but mean Swedish kronor.
CURRENCY_ALIASES = {"KR": "SEK", ":-": "SEK"}

# Letters that the coop slug rule folds before dropping other characters.
COOP_FOLD_FROM = "åäö"
COOP_FOLD_TO = "aao"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def currency_code(text: Column, aliases: Mapping[str, str] = CURRENCY_ALIASES) -> Column:
    """Trimmed upper-case code; three letters pass, known aliases map, else NULL."""
    t = F.upper(strip_space(text))
    mapped = F.lit(None).cast("string")
    for alias, code in aliases.items():
        mapped = F.when(t == F.lit(alias), F.lit(code)).otherwise(mapped)
    return F.when(t.rlike("^[A-Z]{3}$"), t).otherwise(mapped)


def _dash_runs(text: Column) -> Column:
    dashed = F.regexp_replace(text, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def coop_slug(text: Column) -> Column:
    """Lower case, fold å ä ö, other runs to ``-``; empty gives NULL."""
    slug = _dash_runs(F.translate(F.lower(text), COOP_FOLD_FROM, COOP_FOLD_TO))
    return F.nullif(slug, F.lit(""))


def _ascii_folding_tables(limit: int = 0x2500):
    """Translate tables equal to NFKD followed by dropping non-ASCII characters.

    Built from ``unicodedata`` for every code point below ``limit``: a
    character whose folded form is one ASCII character maps to it, one whose
    form is empty is deleted, and the few with longer forms (such as ``½``)
    are listed apart.
    """
    single_from, single_to, dropped, multi = [], [], [], {}
    for cp in range(0x80, limit):
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(folded) == 1:
            single_from.append(ch)
            single_to.append(folded)
        elif not folded:
            dropped.append(ch)
        else:
            multi[ch] = folded
    return "".join(single_from) + "".join(dropped), "".join(single_to), multi


_FOLD_FROM, _FOLD_TO, _FOLD_MULTI = _ascii_folding_tables()

# Ligatures, full-width letters and the like stand above the tables' limit. They and characters with longer forms are rare,
# so they are looked up one by one.
_FOLD_RARE = json.dumps(_FOLD_MULTI | {
    chr(cp): folded
    for cp in range(0x2500, 0x110000)
    if (folded := "".join(c for c in unicodedata.normalize("NFKD", chr(cp)) if ord(c) < 128))
})
_RARE = "[" + "".join(rf"\x{{{ord(ch):X}}}" for ch in _FOLD_MULTI) + r"\x{2500}-\x{10FFFF}]"


def _fold_rare(text: Column) -> Column:
    known = F.from_json(F.lit(_FOLD_RARE), "map<string,string>")
    folded = F.transform(F.regexp_extract_all(text, F.lit("(?s)(.)")), lambda c: F.coalesce(F.try_element_at(known, c), c))
    return F.when(text.rlike(_RARE), F.array_join(folded, "")).otherwise(text)


def ascii_fold(text: Column) -> Column:
    """NFKD decomposition with non-ASCII characters dropped."""
    folded = F.translate(_fold_rare(text), _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, r"[^\x00-\x7F]", "")


def ica_slug(text: Column) -> Column:
    """ASCII-folded, lower case, other runs to ``-``; empty stays ``""``."""
    return _dash_runs(F.lower(ascii_fold(text)))


def contains_pattern(keyword: str | None) -> str:
    """LIKE pattern for "contains keyword", where ``%`` and ``_`` stay wildcards.

    A backslash escapes ``%``, ``_`` or another backslash; before any other
    character it is dropped, and a trailing one is taken literally.
    """
    keyword = keyword or ""
    out, i = [], 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\":
            nxt = keyword[i + 1] if i + 1 < len(keyword) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            if nxt is None:
                out.append("\\\\")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def name_matches(name: Column, keyword: str | None) -> Column:
    """Case-insensitive "contains" match of a product or category name."""
    return name.ilike(contains_pattern(keyword))


def store_filter(store_name: str | None) -> str | None:
    """The store name to compare with, or None for all stores."""
    if store_name is None or store_name == "":
        return None
    return store_name.lower()
