"""Plain DuckDB statements of what the queries compute, which the tests compare them with.

Each statement is a `.sql` file beside the query's code. Its first line may read
`-- uses: a, b` to refer to other statements as if they were tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str, folder: Path | None = None) -> str:
    """The named statement, of the library or in `folder`, and all that it uses, as one query."""
    files = _files() | ({name: folder / f"{name}.sql"} if folder else {})
    bodies: dict[str, str] = {}

    def add(part: str) -> None:
        body = files[part].read_text(encoding="utf-8")
        if body.startswith(_USES_DIRECTIVE):
            uses, _, body = body.removeprefix(_USES_DIRECTIVE).partition("\n")
            for used in uses.split(","):
                add(used.strip())
        bodies.setdefault(part, body)

    add(name)
    parts = ",\n".join(f"{part} AS (\n{body})" for part, body in bodies.items())
    return f"WITH {parts}\nSELECT * FROM {name}"
