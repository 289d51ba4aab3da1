"""Reference SQL (DuckDB dialect) stating what some queries return."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of one query; ``{entries}`` stands for the parsed list entries and the catalog's name keys."""
    def text(file: str) -> str:
        return resources.files(__package__).joinpath(file).read_text(encoding="utf-8")

    return text(f"{name}.sql").replace("{entries}", text("entries.inc"))
