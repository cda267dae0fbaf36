"""Independent SQL statements of the reports, used to test them.

Each ``sql/<report>.sql`` file states a report's result in plain SQL over the
source tables registered as views under their own names (the DuckDB dialect).
A file whose first line is ``-- needs: a, b`` continues the ``WITH`` list of
the shared preludes ``sql/_a.sql`` and ``sql/_b.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE_NAMES = {"detail": "_detail", "customer_revenue": "_customer_revenue", "bridge": "_bridge"}


def report_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def report_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if not first.startswith("-- needs:"):
        return body
    needs = [n.strip() for n in first[len("-- needs:"):].split(",")]
    preludes = [(SQL_DIR / f"{PRELUDE_NAMES[n]}.sql").read_text().strip() for n in needs]
    return "WITH " + ",\n".join(preludes) + "\n" + rest
