"""Reference SQL of the jobs whose result plain SQL can state.

Each ``.sql`` file beside a module's code states, over the input tables
registered as views under their own names, what one job returns. The tests
run that SQL with DuckDB and compare its rows with the job's.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("ranscope.plans", "ranscope.operators", "ranscope.sources")


def load_reference_sql() -> dict[str, str]:
    """Job name -> SQL text, from every ``sql/<job>.sql`` of the packages."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out
