"""Reference SQL (DuckDB dialect) stating what some jobs return, used as test oracles.

Each ``<job>.sql`` reads the tables as views under their own names and uses
the job's default parameters.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
