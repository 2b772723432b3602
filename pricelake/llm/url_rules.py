"""Allow and block rules for web addresses, looked up in a trie that every task holds.

The trie runs over reversed host labels (``org``, ``example``, ``www``) and, at each host, over path segments. One walk
along an address finds all rules that fit it, and the longest of them decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricelake.llm.frames import add_text_columns

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_HOST_END, _PATH_END = re.compile("[/?#]"), re.compile("[?#]")


@dataclass
class _Paths:
    """Rules by path: ``ends`` holds what may follow here, without a further full segment."""

    segments: dict[str, _Paths] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


@dataclass
class _Hosts:
    labels: dict[str, _Hosts] = field(default_factory=dict)
    paths: _Paths | None = None


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host stands between the first ``://`` and ``/``, ``?`` or ``#``; the path ends at ``?`` or ``#``.

    Host letters A-Z are lower-cased. An address that is NULL or has no ``://`` gives two empty strings.
    """
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = _HOST_END.split(rest, maxsplit=1)[0]
    return host.translate(_LOWER), _PATH_END.split(rest[len(host) :], maxsplit=1)[0]


class UrlRules:
    """``rules`` are (verdict, rule) pairs such as ``("block", "example.org/es/")``: a host and the start of a path.

    A rule fits its host and all subdomains if the address's path starts with the rule's. Among those that fit,
    the one with the longest text wins (the more specific host if equal). Of a rule given twice the last counts.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root = _Hosts()
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.labels.setdefault(label, _Hosts())
            node.paths = paths = node.paths or _Paths()
            *full, rest = (slash + path).split("/")
            for segment in full:
                paths = paths.segments.setdefault(segment, _Paths())
            paths.ends[rest] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule and its verdict, or two Nones."""
        best: tuple[str | None, str | None] = (None, None)
        node: _Hosts | None = self.root
        parts = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            paths, depth = node.paths, 0
            while paths:
                rest = parts[depth] if depth < len(parts) else None
                for start, found in paths.ends.items():
                    if rest is not None and rest.startswith(start) and len(found[0]) >= len(best[0] or ""):
                        best = found
                paths = paths.segments.get(rest) if depth < len(parts) - 1 else None
                depth += 1
        return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, the deciding ``rule`` (NULL if none) and ``verdict``.

    Addresses that no rule fits get ``default``. The trie travels with the task code, so keep the rule list to what
    a task can hold (millions). Repeated rows are judged each; other columns are ignored.
    """
    trie = UrlRules(rules)

    def judge(urls):
        split = [split_url(url) for url in urls]
        found = [trie.find(*parts) for parts in split]
        return [[h for h, _ in split], [p for _, p in split], [r for r, _ in found], [v or default for _, v in found]]

    return add_text_columns(pages, "url", lambda: judge, "host string, path string, rule string, verdict string", ["page_id"])
