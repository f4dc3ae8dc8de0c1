"""Plain-SQL statements of what the jobs return, used to test them.

Each `<job>.sql` file beside the jobs states one job's result in portable
SQL over the input tables, registered as views under their table names.
Helper files define shared steps (typed samples, worn samples, the ordered
sequence view, the subject threshold); `reference_sql` puts the helpers a
statement needs in front of it as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared steps: view name -> file, in dependency order.
HELPER_VIEWS = (
    ("typed_samples", "typed_samples.sql"),
    ("worn", "worn_samples.sql"),
    ("worn_sequence", "worn_sequence.sql"),
    ("subject_threshold", "subject_threshold.sql"),
    ("worn_channels", "worn_channels.sql"),
    ("labelled_doubles", "labelled_doubles.sql"),
    ("all_doubles", "all_doubles.sql"),
    ("test_doubles", "test_doubles.sql"),
    ("labelled_categories", "labelled_categories.sql"),
    ("test_categories", "test_categories.sql"),
    ("participant_numbers", "participant_numbers.sql"),
    ("column_roles", "column_roles.sql"),
    ("missing_profile", "missing_profile.sql"),
    ("target_correlation", "target_correlation.sql"),
)


def _read(package: str, filename: str) -> str:
    return resources.files(package).joinpath(filename).read_text().strip().rstrip(";")


def _uses(sql: str, view: str) -> bool:
    return re.search(rf"\b{re.escape(view)}\b", sql) is not None


def reference_sql(name: str, package: str = "wristlab.plans") -> str:
    """The statement in `<name>.sql`, preceded by the helper views it uses."""
    body = _read(package, f"{name}.sql")
    helpers = {view: _read("wristlab.plans", f) for view, f in HELPER_VIEWS
               if resources.files("wristlab.plans").joinpath(f).is_file()}
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for view, sql in helpers.items():
            if view not in needed and _uses(text, view):
                needed.add(view)
                frontier.append(sql)
    ctes = [f"{view} AS (\n{helpers[view]}\n)" for view, _ in HELPER_VIEWS if view in needed]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS result"
