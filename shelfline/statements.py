"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The statements live in the ``sql`` folders next to the jobs. They favor simplicity over
scalability, and serve as both an independent test oracle and concise documentation.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statements() -> dict[str, str]:
    """Return the SQL statements by job name, expanding ``${other_job}`` to that job's statement."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in files("shelfline").joinpath(package, "sql").iterdir()
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}
