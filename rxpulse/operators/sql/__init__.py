"""Reference SQL (DuckDB dialect) stating what the deterministic reports return.

Each ``<report>.sql`` file is a query over the raw tables registered as
views under their own names.  Bodies refer to cleaned tables as
``clean_<table>`` and to a few derived tables (``rep_features``,
``rep_scorecard``) by name; ``reference_sql`` prefixes the queries those
names need, dependencies first, as common table expressions.  The test
suite runs these statements in DuckDB and compares them with the Spark
reports.
"""

from __future__ import annotations

import re
from importlib import resources

# Table name used inside bodies -> file holding the query that builds it.
DERIVED = {
    "clean_pharma_sales": "clean_sales",
    "clean_hcp_master": "clean_hcps",
    "clean_territories": "clean_territories",
    "clean_rep_activity": "clean_activity",
    "clean_prescriptions": "clean_prescriptions",
    "clean_promotion_campaigns": "clean_promotions",
    "rep_features": "build_rep_features",
    "rep_scorecard": "score_sales_reps",
    "drug_reference": "ingest_drug_labels",
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def _uses(body: str) -> list[str]:
    return [t for t in DERIVED if re.search(rf"\b{t}\b", body)]


def reference_sql(name: str) -> str:
    """The complete statement for report ``name``, with the CTEs it depends on."""
    body = _read(name)
    order: list[str] = []

    def visit(table: str) -> None:
        if table in order:
            return
        for dep in _uses(_read(DERIVED[table])):
            visit(dep)
        order.append(table)

    for t in _uses(body):
        visit(t)
    if not order:
        return body
    ctes = ",\n".join(f"{t} AS (\n{_read(DERIVED[t])}\n)" for t in order)
    if re.match(r"(?is)^\s*with\s", body):
        return re.sub(r"(?is)^\s*with\s", lambda _: f"WITH {ctes},\n", body, count=1)
    return f"WITH {ctes}\n{body}"
