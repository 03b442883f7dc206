"""Reference implementations of the plans in plain DuckDB SQL.

The files in `sql/` are named after the plans and use the templates in `sql/shared/`. They favour
clarity over performance and share no logic with the Spark code, so tests can compare the two
implementations. Each source table must be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from stockwright import templates

_ISO_DATE_PATTERN = r"(19|20)\d\d-\d\d-\d\d"
_DECIMAL_CAST_TEMPLATE = "CAST(replace({}, ',', '.') AS DECIMAL(18, %d))"


def _make_parser_macro(pattern: str, cast_template: str) -> Callable[[str], str]:
    def render_parse_sql(expr: str) -> str:
        trimmed = f"trim({expr}, ' ')"
        matches_pattern = f"regexp_full_match({trimmed}, '{pattern}')"
        return f"if({matches_pattern}, TRY({cast_template.format(trimmed)}), NULL)"

    return render_parse_sql


MACROS = {
    "whole": _make_parser_macro(r"-?\d{1,9}", "CAST({} AS BIGINT)"),
    "id": _make_parser_macro(r"\d{1,18}", "CAST({} AS BIGINT)"),
    "dec2": _make_parser_macro(r"-?\d{1,9}([.,]\d{1,2})?", _DECIMAL_CAST_TEMPLATE % 2),
    "dec3": _make_parser_macro(r"-?\d{1,9}([.,]\d{1,3})?", _DECIMAL_CAST_TEMPLATE % 3),
    "dec7": _make_parser_macro(r"-?\d{1,9}([.,]\d{1,7})?", _DECIMAL_CAST_TEMPLATE % 7),
    "iso": _make_parser_macro(_ISO_DATE_PATTERN, "CAST({} AS DATE)"),
    "dmy": _make_parser_macro(
        r"\d\d/\d\d/(19|20)\d\d", "CAST(try_strptime({}, '%d/%m/%Y') AS DATE)"
    ),
    "time": _make_parser_macro(
        _ISO_DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?",
        "CAST(left({}, 26) AS TIMESTAMP)",
    ),
    "today": "DATE '2016-05-31'",
}


def render_statements(
    extra_templates: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Render the available reference SQL by plan name, plus any `extra_templates` built on it."""
    query_templates = {
        **templates.load_sql_files(__package__),
        **(extra_templates or {}),
    }
    all_templates = {
        **templates.load_sql_files(__package__, "sql/shared"),
        **query_templates,
    }
    return {
        name: templates.render(name, all_templates, MACROS)
        for name in sorted(query_templates)
    }
