"""DuckDB SQL that states what some jobs return, read from ``plans/sql``.

Each job's file holds its final query; a shared file per workload holds the
common steps (census ingest and clean, sales scan and quarantine, academic
defaults) as named subqueries.  The views are the input tables by name.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
SHARED = {"census_": ["census_clean_rows"], "sales_": ["sales_records"],
          "academic_": ["academic_staged_rows", "academic_registry"]}
# Jobs over the loaded registry share the academic steps.
REGISTRY_JOBS = ("students_by_department", "students_by_status_year", "offerings_by_term", "offerings_by_professor",
                 "enrollments_by_student", "enrollment_score_filled", "enrollment_letter_grade",
                 "enrollment_detail", "department_grade_summary", "enrollment_status_summary",
                 "offering_capacity_usage", "advisor_load", "course_grade_distribution",
                 "student_credit_summary")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def job_sql(name: str) -> str:
    """Full DuckDB SQL of a job: its shared steps, then its own query."""
    body = _read(name)
    for prefix, shared in SHARED.items():
        if name.startswith(prefix) or (prefix == "academic_" and name in REGISTRY_JOBS):
            steps = ",\n".join("\n".join(line for line in _read(part).splitlines() if not line.startswith("--"))
                               for part in shared)
            return f"WITH {steps}\n{body}"
    return body


def job_names() -> list[str]:
    shared = {part for parts in SHARED.values() for part in parts}
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in shared)


ORACLE_SQL = {name: job_sql(name) for name in job_names()}
