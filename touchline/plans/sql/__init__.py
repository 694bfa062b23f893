"""Reference SQL, one file per query, stating what that query returns.

Each file is plain SQL over the landed feed tables registered under their
own names; the test suite runs it in an embedded engine and compares the
result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (HERE / f"{name}.sql").read_text()
