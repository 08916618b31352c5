"""DuckDB reference queries for the reports, used by the tests to verify the jobs' output."""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` placeholder into a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({statement(match[1])})", template)
