"""The gold star, described once.

Each ``StarTable`` names the table it starts from, the tables it looks up and
its columns.  Both forms of the star come from this description: DataFrames
with skew-safe lookups, and the SQL text of the published views.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.joins import hot_keys, lookup_join


@dataclass(frozen=True)
class Lookup:
    """Columns taken from the rows of ``table`` whose ``key`` equals the source's ``on``."""

    table: str
    on: str
    key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class StarTable:
    """``columns`` maps each output column to a SQL expression over source and looked-up columns."""

    source: str
    lookups: tuple[Lookup, ...]
    columns: dict[str, str]
    where: str = "true"

    def build(self, tables: dict[str, DataFrame], salt_cols: Sequence[str] | None = None) -> DataFrame:
        """The rows as a DataFrame; hot keys are sought in the source, once for each key column."""
        source = tables[self.source].where(self.where)
        hot = {on: hot_keys(source, on, sample_cols=salt_cols) for on in {lookup.on for lookup in self.lookups}}
        joined = source
        for lookup in self.lookups:
            found = tables[lookup.table].select(F.col(lookup.key).alias("_looked_up"), *lookup.columns)
            joined = lookup_join(joined, found, lookup.on, "_looked_up", salt_cols=salt_cols, hot=hot[lookup.on])
        return joined.select(*[F.expr(value).alias(name) for name, value in self.columns.items()])

    def sql(self, place: Callable[[str], str]) -> str:
        """The rows as a query; ``place`` gives a table's full name."""
        columns = ", ".join(f"{value} AS {name}" for name, value in self.columns.items())
        joins = "".join(
            f" LEFT JOIN (SELECT {lookup.key} AS _key{i}, {', '.join(lookup.columns)} FROM {place(lookup.table)})"
            f" ON {lookup.on} = _key{i}"
            for i, lookup in enumerate(self.lookups)
        )
        return f"SELECT {columns} FROM {place(self.source)}{joins} WHERE {self.where}"


CUSTOMERS = StarTable(
    source="crm_cust_info",
    lookups=(
        Lookup("erp_cust_az12", on="cst_key", key="cid", columns=("bdate", "gen")),
        Lookup("erp_loc_a101", on="cst_key", key="cid", columns=("cntry",)),
    ),
    columns={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "marital_status": "cst_marital_status",
        "gender": C.prefer_source_sql("cst_gndr", "gen"),
        "birthdate": "bdate",
        "create_date": "cst_create_date",
        "country": "cntry",
    },
)

#: Only a product's open version is in the star.
PRODUCTS = StarTable(
    source="crm_prd_info",
    where="prd_end_dt IS NULL",
    lookups=(Lookup("erp_px_cat_g1v2", on="cat_id", key="id", columns=("cat", "subcat", "maintenance")),),
    columns={
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance": "maintenance",
        "cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    },
)

SALES = StarTable(
    source="crm_sales_details",
    lookups=(
        Lookup("dim_products", on="sls_prd_key", key="product_number", columns=("product_key",)),
        Lookup("dim_customers", on="sls_cust_id", key="customer_id", columns=("customer_key",)),
    ),
    columns={
        "order_number": "sls_ord_num",
        "product_key": "product_key",
        "customer_key": "customer_key",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "sales_amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
    },
)
