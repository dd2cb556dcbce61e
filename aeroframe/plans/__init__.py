"""Reports over the aviation tables, plus reference SQL for checking them.

Each report that has an exact answer also ships that answer as a standalone
SQL text (``<report>.sql`` in this folder), written against the raw tables
``airline``, ``airport``, ``route``, ``plane`` and ``route_dumps`` and the
normalised forms ``n_airline``, ``n_airport``, ``n_route`` and ``n_plane``
defined in ``normalised.sql``. ``reference_sql(name)`` returns the complete
statement, for any SQL engine that has the raw tables as views.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def with_normalised_tables(body: str) -> str:
    """A complete statement: the normalised tables defined inline, then ``body``."""
    prelude = _read("normalised")
    return f"WITH {prelude},\n_report AS (\n{body.strip().rstrip(';')}\n)\nSELECT * FROM _report"


def reference_sql(name: str) -> str:
    """The reference statement for report ``name``, normalised tables defined inline."""
    return with_normalised_tables(_read(name))


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
