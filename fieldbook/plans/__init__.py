"""DataFrame plans of the weather curation and the enrolment report, and their jobs."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str, **tokens: object) -> str:
    """Text of the DuckDB check query ``name``.sql kept beside these plans.

    Each file states, over views named like the tables, what one plan returns; the
    test suite runs it in DuckDB and compares. ``tokens`` fill ``__KEY__`` markers.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for key, value in tokens.items():
        text = text.replace(f"__{key.upper()}__", str(value))
    return text


def with_view(name: str, body_sql: str, query_sql: str) -> str:
    """``query_sql`` with ``body_sql`` bound as the common table ``name``."""
    return f"WITH {name} AS (\n{body_sql}\n)\n{query_sql}"
