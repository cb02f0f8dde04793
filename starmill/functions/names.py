"""Quoting for column names that come from the data."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it is not parsed as a nested field path."""
    return "`" + name.replace("`", "``") + "`"
