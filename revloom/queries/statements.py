"""Reference SQL, in DuckDB's dialect, that defines each query's expected result for the default run.

The statements are written for clarity, not speed: they use unoptimized joins and expand every snapshot.
The tests run them over the same input tables and compare the results with Spark's.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


class Statements:
    """Loads ``<name>.sql`` files from the given folders, expanding ``${other}`` to ``other.sql`` as a subquery."""

    def __init__(self, *folders: Path):
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{self[match[1]]})", sql)
