"""Load the plain SQL statements that accompany the queries."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the DuckDB statement from each `<name>.sql`, ready to run against views of the tables.

    Dependencies listed on a file's `-- uses:` line are prepended as common table expressions.
    """
    sources = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sources[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(cte for dep in deps for cte in (*resolve_deps(dep), dep))
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(f"{dep} AS (\n{sources[dep]})" for dep in resolve_deps(name))
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sources[name]})\n"
            if ctes
            else sources[name]
        )

    return {name: build_statement(name) for name in sorted(sources)}
