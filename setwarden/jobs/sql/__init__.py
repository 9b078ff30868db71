"""Reference SQL (DuckDB dialect) that defines each job's expected result over the input tables.

Each file is named after its job. The queries favour clarity over speed; the tests run them on
small datasets and compare the results with the jobs' output. A `{{name}}` placeholder expands to
the shared common table expressions in `parts/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def render_job_sql(name: str) -> str:
    """Return the reference SQL for the job `name`, with placeholders expanded recursively."""
    template = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: render_job_sql(f"parts/{match[1]}"), template
    )
