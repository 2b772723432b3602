"""Reference SQL of the catalogue queries, one ``.sql`` file per query in ``sql/``.

Each file states, in plain SQL over the tables under their own names, what
the query of the same name returns with its default parameters. The test
suite runs these in DuckDB and compares the answers with the Spark jobs.
Files whose name starts with ``_`` are shared fragments: ``{validated_feed}``
in a statement stands for the common table expressions of
``_validated_feed.sql`` (cleaned and validated observations).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("pricelake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def _read(name: str) -> str:
    return (resources.files("pricelake.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    return _read(name).replace("{validated_feed}", _read("_validated_feed").strip())


def ordered(name: str) -> bool:
    """Whether the query's answer is a sequence (its SQL ends with ORDER BY or LIMIT)."""
    text = reference_sql(name).upper()
    return "ORDER BY" in text.split(")")[-1] or "\nORDER BY" in text.rsplit("FROM", 1)[-1]
