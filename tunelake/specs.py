"""SQL specifications of expected job output, which the tests run on DuckDB and compare with Spark.

Specs are stored in the ``sql`` directory of each job's package. Each file contains one query over the source
tables and any other specs it declares as dependencies in a ``-- uses: name, name`` line.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = (
    "tunelake.plans",
    "tunelake.quality",
    "tunelake.reports",
    "tunelake.streaming",
)


@cache
def _load_spec_texts() -> dict[str, str]:
    files = [
        file
        for package in _PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    ]
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def list_spec_names() -> set[str]:
    """Return the names of all specs."""
    return set(_load_spec_texts())


def build_spec_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_load_spec_texts()[spec]})"
        for spec in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = re.findall(r"^-- uses: (.+)$", _load_spec_texts()[name], re.MULTILINE)
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return [*(spec for dep in direct_deps for spec in _resolve_dependencies(dep)), name]
