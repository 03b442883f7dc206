"""Load and render SQL templates."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from importlib.resources import files

Values = Mapping[str, str | Callable[[str], str]]

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?::([^}]+))?\}")


def load_sql_files(package: str, folder: str = "sql") -> dict[str, str]:
    """Return the contents of the `.sql` files in a package folder, keyed by file stem."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(package).joinpath(folder).iterdir()
        if file.name.endswith(".sql")
    }


def render(name: str, templates: Mapping[str, str], values: Values) -> str:
    """Render the named template by substituting its placeholders.

    `${key}` expands to `values[key]`, falling back to the rendered template of that name.
    `${key:argument}` expands to `values[key](argument)`.
    """

    def substitute(placeholder: re.Match[str]) -> str:
        key, argument = placeholder.groups()
        if key not in values:
            return render(key, templates, values)
        return values[key](argument) if argument else values[key]

    return _PLACEHOLDER_PATTERN.sub(substitute, templates[name])
