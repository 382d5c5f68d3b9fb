"""Quote, sanitize and deduplicate data-derived column names, which may contain any character."""

import re
from collections.abc import Iterable, Sequence
from itertools import count


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def clean_name(name: str) -> str:
    """Extract the ASCII alphanumeric sequences and join them with single underscores."""
    return "_".join(re.findall("[A-Za-z0-9]+", name))


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique under Spark's case-insensitive comparison.

    The first occurrence is unchanged. Duplicates get the suffixes ``_2``, ``_3`` and so on,
    skipping any suffix that would collide with another column name.
    """
    used_names = {name.lower() for name in names}
    suffix_counters = {}
    result = []
    for name in names:
        if name.lower() in suffix_counters:
            candidates = (
                f"{name}_{suffix}" for suffix in suffix_counters[name.lower()]
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        suffix_counters[name.lower()] = count(2)
        result.append(name)
    return result


def sanitize_identifiers(names: Iterable[str]) -> list[str]:
    """Return sanitized, unique names that are valid in any file format or model library."""
    return deduplicate_names([clean_name(name) or "column" for name in names])
