"""Publish tables, views and functions under their legacy names so existing SQL runs unchanged.

The legacy convention uses the export's headers as column names and strings for ids. It needs a
separate schema because both conventions define `stock_at_risk`. The legacy schema stores no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from stockwright import templates
from stockwright.operators import ledger
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.publish import objects
from stockwright.sources.catalog import Schema, quote_identifier
from stockwright.sources.layout import CORE_TABLES, header_of

# The legacy names of the six views.
VIEW_NAMES = {
    "po_lead_days": "vw_purchasing_purchaseorders",
    "supplier_lead_time": "vw_purchasing_suppliers",
    "movement_enriched": "vw_warehouse_stockitemtransaction",
    "purchase_unfilled": "vw_purchasing_unfilled",
    "sales_unfilled": "vw_sales_unfilled",
    "stock_ledger": "vw_stock_transactions",
}

# The legacy names of the four functions, which are defined under `sql/legacy/`.
FUNCTIONS = ("day_interval", "find_stockitemid", "get_stock_inventory", "stock_at_risk")

# Legacy column names that do not follow the header naming convention.
COLUMN_NAMES = {
    "stock_supplier_id": "Stock_SupplierID",
    "stock_lead_time_days": "Stock_LeadTimeDays",
}

_INTERNAL_COLUMNS = {
    *(column for table in CORE_TABLES for column in table.columns),
    *ledger.CHANGE_COLUMNS,
    *ledger.ITEM_COLUMNS,
    ledger.BALANCE,
    "expected_lead_days",
    "average_lead_days",
}
_LEGACY_VIEW_COMMENT = "A table under its header names."


def publish_legacy_names(
    legacy_schema: Schema,
    source_schema: Schema,
    sources: Mapping[str, str],
    policy: Policy = DEFAULT_POLICY,
    loaded_tables: Iterable[str] | None = None,
) -> None:
    """Create or replace the legacy equivalent of each table, view and function in `source_schema`.

    Table views are built from `loaded_tables` (the tables imported into `source_schema`) if given,
    otherwise from `sources`. Legacy views of any other tables are dropped.
    """
    if legacy_schema.name.lower() == source_schema.name.lower():
        raise ValueError("the legacy names need a schema of their own")

    if loaded_tables is None:
        table_queries = {
            t.loaded_name: _build_legacy_select(t.columns, sources[t.name])
            for t in CORE_TABLES
        }
    else:
        table_queries = {
            name: f"SELECT * FROM {source_schema.qualified(name)}"
            for name in loaded_tables
        }
    for name, query in table_queries.items():
        legacy_schema.replace_view(name, query, _LEGACY_VIEW_COMMENT)
    legacy_schema.retire(
        _LEGACY_VIEW_COMMENT, keep=[*table_queries, *VIEW_NAMES.values()]
    )

    view_columns = {view: source_schema.table(view).columns for view in VIEW_NAMES}
    for view, name in VIEW_NAMES.items():
        legacy_schema.replace_view(
            name,
            _build_legacy_select(view_columns[view], source_schema.qualified(view)),
        )

    # The functions declare INT, which fits any two exported quantities but can overflow when packs
    # are converted to units.
    int_columns = () if policy.in_units else ("quantity", ledger.BALANCE)
    sql_templates = {
        **objects.load_definitions(policy),
        **templates.load_sql_files(__package__, "sql/legacy"),
    }
    template_values = {
        **objects.build_template_values(source_schema, sources, policy),
        "legacy": legacy_schema.qualified,
        "ledger_row": ", ".join(
            _alias_to_legacy_name(c, c in int_columns)
            for c in view_columns["stock_ledger"]
        ),
    }
    for name in FUNCTIONS:
        legacy_schema.spark.sql(templates.render(name, sql_templates, template_values))


def _build_legacy_select(columns: Iterable[str], source: str) -> str:
    return f"SELECT {', '.join(map(_alias_to_legacy_name, columns))} FROM {source}"


def _alias_to_legacy_name(column: str, as_int: bool = False) -> str:
    """Return SQL that aliases a column to its legacy name. Extra export columns need no alias."""
    if column not in _INTERNAL_COLUMNS:
        return quote_identifier(column)
    expr = f"string({column})" if column.endswith("_id") else column
    legacy_name = COLUMN_NAMES.get(column, header_of(column))
    return f"int({expr}) AS {legacy_name}" if as_int else f"{expr} AS {legacy_name}"
