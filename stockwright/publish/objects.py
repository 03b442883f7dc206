"""Create the six views and four functions in a schema.

The catalog stores views and functions as SQL text, so they are defined in the files under `sql/`.
They store no data and reflect later changes to their source tables. They do not assume unique ids,
since a freshly imported table may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright import templates
from stockwright.functions.forms import TEXT_FORMATS
from stockwright.operators.joins import union_all
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import get_parquet_path
from stockwright.sources.layout import CORE_TABLES, Table

SCALAR_FUNCTION = "scalar_function"
VIEW = "view"
TABLE_FUNCTION = "table_function"

# In dependency order: each object is listed after the objects it references.
OBJECTS = {
    "day_interval": SCALAR_FUNCTION,
    "po_lead_days": VIEW,
    "supplier_lead_time": VIEW,
    "movement_enriched": VIEW,
    "purchase_unfilled": VIEW,
    "sales_unfilled": VIEW,
    "stock_ledger": VIEW,
    "find_item": TABLE_FUNCTION,
    "item_inventory": TABLE_FUNCTION,
    "stock_at_risk": TABLE_FUNCTION,
}
VIEWS = tuple(name for name, kind in OBJECTS.items() if kind == VIEW)
ITEM_LOOKUPS = ("purchase_unfilled", "sales_unfilled", "find_item", "item_inventory")

# Maximum number of copies of one ledger row that a single task emits at a time.
COPIES_PER_RUN = 65_536
# Lines of the same order and item share a window if their ids differ only in this many low bits.
LINE_BITS = 12


def attach_parquet(
    schema: Schema, folder: str, tables: Collection[Table] = CORE_TABLES
) -> dict[str, str]:
    """Register a folder's Parquet data as external tables and return the `sources` mapping."""
    for table in tables:
        schema.attach_table(
            table.name, get_parquet_path(folder, table.name), table.schema
        )
    return {table.name: schema.qualified(table.name) for table in tables}


def get_full_source_key(table: Table) -> str:
    """Return the optional `sources` key for a table including the columns outside its layout."""
    return f"{table.name}_in_full"


def publish(
    schema: Schema,
    sources: Mapping[str, str],
    policy: Policy = DEFAULT_POLICY,
    only: Collection[str] = tuple(OBJECTS),
) -> None:
    """Create or replace the views and functions. `sources` maps each table to a name or subquery."""
    sql_templates = load_definitions(policy)
    template_values = build_template_values(schema, sources, policy)
    for name in OBJECTS:
        if name in only:
            schema.spark.sql(templates.render(name, sql_templates, template_values))


def load_definitions(policy: Policy) -> dict[str, str]:
    """Load the SQL templates for the objects and their shared snippets, keyed by name."""
    purchased_expr = "${purchased_units}" if policy.in_units else "quantity"
    return {**templates.load_sql_files(__package__), "purchased": purchased_expr}


def build_template_values(
    schema: Schema, sources: Mapping[str, str], policy: Policy
) -> templates.Values:
    """Build the template substitutions: source tables, text parsers and policy settings."""
    return {
        **{
            get_full_source_key(table): sources[table.name]
            for table in CORE_TABLES
            if table.name in sources
        },
        **sources,
        **{name: text_format.sql for name, text_format in TEXT_FORMATS.items()},
        "object": schema.qualified,
        "line_bits": f"{LINE_BITS:d}",
        "copies_per_run": f"{COPIES_PER_RUN:d}",
        "today": f"DATE '{policy.today:%Y-%m-%d}'",
        "low_stock": f"{policy.low_stock:d}",
        "excluded_orders": ", ".join(
            f"{order_id:d}L" for order_id in policy.excluded_orders
        ),
    }


def count_rows(schema: Schema, name: str, *args: object) -> DataFrame:
    """Count the rows of a view, or of a table function called with `args`, as a one-row `result`."""
    relation = (
        name if OBJECTS[name] == VIEW else f"{name}({', '.join('?' for _ in args)})"
    )
    return with_object_label(
        name, schema.sql(f"SELECT count(*) FROM {relation}", args=list(args))
    )


def with_object_label(name: str, result_df: DataFrame) -> DataFrame:
    """Prepend `object_name` and `object_kind` columns to a single-value result."""
    return result_df.toDF("result").select(
        F.lit(name).alias("object_name"),
        F.lit(OBJECTS[name]).alias("object_kind"),
        "result",
    )


def run_smoke_test(schema: Schema, fragment: str, item_id: int) -> DataFrame:
    """Query each object by name and report its row count, or total lead days for `day_interval`."""
    order_date, expected_date = (
        TEXT_FORMATS["iso"].sql(c) for c in ("order_date", "expected_delivery_date")
    )
    lead_days_df = schema.sql(
        f"SELECT coalesce(sum(days), 0) "
        f"FROM (SELECT day_interval({expected_date}, {order_date}) AS days FROM po_lead_days)"
    )
    return union_all(
        [
            with_object_label("day_interval", lead_days_df),
            *(count_rows(schema, view) for view in VIEWS),
            count_rows(schema, "find_item", fragment),
            count_rows(schema, "item_inventory", item_id),
            count_rows(schema, "stock_at_risk"),
        ]
    )


def find_inventories_by_fragment(schema: Schema, fragments: DataFrame) -> DataFrame:
    """Return the ledger of every item matching each `fragment`, via lateral joins on both lookups."""
    return schema.sql(
        """
        SELECT asked.fragment, found.stock_item_id, entry.position, entry.stock_item_name,
               entry.order_type, entry.inventory_impact_date, entry.quantity,
               entry.expected_quantity_on_hand
        FROM {fragments} AS asked,
             LATERAL find_item(asked.fragment) AS found,
             LATERAL item_inventory(found.stock_item_id) AS entry
        """,
        fragments=fragments,
    )
