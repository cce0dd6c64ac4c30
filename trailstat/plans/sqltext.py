"""Reading the named SQL blocks that state what a job computes, as a second, independent form.

A ``.sql`` file holds blocks introduced by ``-- name: <table>``. ``with_chain`` turns the blocks
into one statement: each block becomes a common table expression, and a final query selects
from them. The statements are portable SQL, used to check the DataFrame jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_MARK = re.compile(r"^-- name: (\w+)\s*$", re.MULTILINE)


def load_blocks(path: str | Path) -> dict[str, str]:
    """The named blocks of a ``.sql`` file, in file order."""
    text = Path(path).read_text()
    parts = _MARK.split(text)
    return {parts[i]: parts[i + 1].strip() for i in range(1, len(parts), 2)}


def with_chain(blocks: dict[str, str], names: list[str], final: str, alias: dict[str, str] | None = None) -> str:
    """One statement: the blocks ``names`` as CTEs (``alias`` maps a CTE name to the block it
    takes), then ``final``."""
    alias = alias or {}
    ctes = ",\n".join(f"{name} AS (\n{blocks[alias.get(name, name)]}\n)" for name in names)
    return f"WITH {ctes}\n{final}"
