"""DuckDB statements that state what some queries return, used as test oracles."""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    """A statement without its leading comment line, for use as a subquery."""
    return "\n".join(line for line in load(name).splitlines() if not line.startswith("--"))


def load(name: str) -> str:
    """Statement ``name``; a ``{other}`` placeholder naming another statement
    expands to that statement's body, so statements can build on each other."""
    text = _raw(name)
    for other in available():
        token = "{" + other + "}"
        if other != name and token in text:
            text = text.replace(token, _body(other))
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
