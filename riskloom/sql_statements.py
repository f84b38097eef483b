"""SQL statements kept beside the jobs, each stating what one job returns, written for an
independent SQL engine (DuckDB).

Each `.sql` file states in plain SQL what one job returns, over tables registered under
their own names. The test suite runs them and compares results with the Spark jobs. A file
may include another job's statement as a subquery with `{{name}}`.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_text(name: str, package: str = "riskloom.operators") -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + sql_text(m.group(1), package) + ")", text).strip().rstrip(";")


def available(package: str = "riskloom.operators") -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
