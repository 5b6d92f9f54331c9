"""Table builds, quality checks and layer loads.

Next to several builds lies a ``<name>.sql`` file: the same result stated
in plain SQL over the input tables (written for DuckDB), used by the tests
as an independent statement of what the build returns.  Some start from cleaned
tables (``silver_sales``, ``silver_products`` and ``product_history``).  A file may refer
to another with ``{{other_name}}``, which ``reference_sql`` expands to a
parenthesised subquery.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGES = ("strata.plans.silver", "strata.plans.gold", "strata.plans.quality", "strata.plans.reports")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw_sql(name: str) -> str:
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with its includes expanded."""
    text = _raw_sql(name)
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)
