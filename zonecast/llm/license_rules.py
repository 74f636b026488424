"""Signature rules for license detection, loaded from ``license_rules.txt``."""

import re
from importlib import resources
from typing import NamedTuple


class Rule(NamedTuple):
    """A whole-word regex, matched against lower-case words joined by single spaces.

    Every match must contain the word ``keyword``. ``confidence`` is also the rule's priority. A rule
    without a label only suppresses others, and a ``base`` rule's label is reported even if it is suppressed.
    """

    label: str | None
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


def parse_rules(table: str) -> tuple[Rule, ...]:
    """Parse rules in the format described in ``license_rules.txt``."""
    rules, section = [], None
    for line in map(str.strip, table.splitlines()):
        if header := re.fullmatch(r"\[(\w+) ([\d.]+)]", line):
            section = float(header[2]), header[1] == "base"
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            rules.append(
                Rule(None if label == "-" else label, keyword, pattern, *section)
            )
    return tuple(rules)


def builtin_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the package."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
