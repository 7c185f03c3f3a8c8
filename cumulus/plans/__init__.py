"""End-to-end jobs composed from the operators.

Some queries carry a reference SQL statement (``<query>.sql`` beside the
module) that states the same result over the input tables registered as views
under their own names; the test suite checks each query against it with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
