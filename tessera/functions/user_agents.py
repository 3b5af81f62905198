"""Browser, OS and device families from user-agent strings, as ordered regex rules.

The rules follow the family names that common user-agent parsers report;
the first rule that matches wins and anything else is ``Other``.  Matching
is case-sensitive, as a parser's patterns are, so an agent string that was
upper-cased on the way in falls back to ``Other``.  Each family is one
``coalesce(when(rlike, name), ...)`` column, evaluated in generated JVM
code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser families, first match wins: (family, Java regular expression).
BROWSER_RULES = [
    ("Firefox iOS", r"FxiOS/"),
    ("Firefox Mobile", r"Mobile.*Firefox/|Android.*Firefox/"),
    ("Firefox", r"Firefox/"),
    ("Edge", r"Edg(e|A|iOS)?/"),
    ("Opera", r"OPR/|Opera"),
    ("Samsung Internet", r"SamsungBrowser/"),
    ("Chrome Mobile iOS", r"CriOS/"),
    ("Chrome Mobile", r"Android.*Chrome/.*Mobile"),
    ("Chrome", r"Chrome/"),
    ("Mobile Safari", r"(iPhone|iPod|iPad).*Mobile/.*Safari/"),
    ("Safari", r"Version/.*Safari/"),
    ("IE", r"MSIE |Trident/"),
]
# Operating-system families, first match wins.
OS_RULES = [
    ("Windows Phone", r"Windows Phone"),
    ("Windows", r"Windows"),
    ("iOS", r"iPhone OS|CPU OS|iPad|iPhone|iPod"),
    ("Mac OS X", r"Mac OS X"),
    ("Android", r"Android"),
    ("Chrome OS", r"CrOS"),
    ("Ubuntu", r"Ubuntu"),
    ("Linux", r"Linux"),
]
# Device families, first match wins; crawlers are reported as "Spider".
DEVICE_RULES = [
    ("Spider", r"(?i)bot\b|crawler|spider"),
    ("iPhone", r"iPhone"),
    ("iPad", r"iPad"),
    ("iPod", r"iPod"),
]
OTHER = "Other"


def family(agent: Column, rules: Sequence[tuple[str, str]]) -> Column:
    return F.coalesce(*[F.when(agent.rlike(pattern), F.lit(name)) for name, pattern in rules], F.lit(OTHER))


def browser_family(agent: Column) -> Column:
    return family(agent, BROWSER_RULES)


def os_family(agent: Column) -> Column:
    return family(agent, OS_RULES)


def device_family(agent: Column) -> Column:
    return family(agent, DEVICE_RULES)
