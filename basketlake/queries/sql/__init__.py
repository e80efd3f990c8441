"""What each exact query returns, stated in DuckDB SQL over the source tables. Tests compare the two.

This folder has a file per query, and ``views`` the definitions that several share. A file may start with
``-- uses: a, b`` to read other files as views. ``a=c`` defines the view ``a`` by the file ``c``, for this file
and all that it uses, which is how one result is stated over other lines.
"""

from __future__ import annotations

from importlib import resources

_HEADER = "-- uses:"


def has_statement(query: str) -> bool:
    return (resources.files(__name__) / f"{query}.sql").is_file()


def _read(name: str) -> tuple[list[str], str]:
    folder = (
        resources.files(__name__)
        if has_statement(name)
        else resources.files(__name__) / "views"
    )
    text = (folder / f"{name}.sql").read_text(encoding="utf-8").strip()
    if not text.startswith(_HEADER):
        return [], text
    header, body = text.split("\n", 1)
    return [entry.strip() for entry in header.removeprefix(_HEADER).split(",")], body


def with_views(uses: list[str], body: str) -> str:
    """One self-contained statement from a query and the views that it reads."""
    views: dict[str, str] = {}

    def define(entry: str) -> None:
        view, _, file = entry.partition("=")
        if view in views:
            return
        needed, text = _read(file or view)
        if any("=" in other for other in needed):
            text = with_views(needed, text)
        else:
            for other in needed:
                define(other)
        views[view] = text

    for entry in uses:
        define(entry)
    definitions = ",\n".join(f"{view} AS (\n{text}\n)" for view, text in views.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)" if views else body


def load_statement(name: str) -> str:
    """The SQL of a query, with the views that it reads defined in front of it."""
    return with_views(*_read(name))
