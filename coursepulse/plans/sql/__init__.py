"""DuckDB SQL that states what some jobs return, over the source tables.

Each file is named for what it computes and is used by the tests as an
independent statement of the expected rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of ``name``; ``@other@`` includes another file as a subquery."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "@" in text:
        start = text.index("@")
        end = text.index("@", start + 1)
        inner = load(text[start + 1:end])
        text = text[:start] + "\n" + inner + "\n" + text[end + 1:]
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
