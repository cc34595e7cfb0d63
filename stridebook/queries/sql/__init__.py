"""A second, independent statement of what the queries return, in DuckDB SQL. The tests compare the two.

Each file is named for what it computes and reads the warehouse's tables by name. `{{other}}` stands for the text
of `other.sql`; the files in `parts/` are only used that way.
"""

import re
from importlib import resources

_FILES = resources.files(__name__)


def names() -> list[str]:
    """The names of all complete statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FILES.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """A statement with everything that it includes written out."""
    text = _FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda included: load_statement(included[1]), text
    )
