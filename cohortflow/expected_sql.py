"""DuckDB statements of what the queries return, stored beside their code as
``.sql`` files, used to test the Spark plans on the same tables."""

from __future__ import annotations

from importlib import resources

PACKAGES = (
    "cohortflow.operators",
    "cohortflow.sinks",
    "cohortflow.sources",
    "cohortflow.plans",
    "cohortflow.streaming",
)


def expected_statements() -> dict[str, str]:
    """Query name -> SQL text, from every ``*.sql`` file of the packages."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
