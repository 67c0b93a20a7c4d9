"""Each job's answer stated in SQL, kept beside the job to check it with a second engine.

Each ``<query>.sql`` file next to the code of a job states, in DuckDB SQL over the
clinic tables registered as views under their names, exactly what that job
returns. Jobs whose answer is approximate or left open (sketches, streaming fee
placement, connected components) have no file; their tests check properties.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("chairside.operators", "chairside.plans", "chairside.streaming")


def answer_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in the job packages."""
    found: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
