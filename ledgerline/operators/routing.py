"""Route each change to an archive dataset by ordered whole-name table rules.

A rule is ``(rule_no, pattern, destination)``; a table name goes to the
lowest-numbered rule whose Java regular expression matches the *whole* name,
case-sensitively, and to the catch-all dataset when none does. Numbered
shards (``t_x_0`` .. ``t_x_15``) thereby fold into one logical dataset.

Testing every pattern against every change is the slow way (one regex per
rule per row). The rule list is split instead into

* literal patterns, matched by one lookup of the name,
* ``<literal>\\d+`` shard patterns, matched by one lookup of the name with its
  trailing ASCII digits removed,
* anything else, tested as an anchored regular expression,

and the lowest matching rule number of the three wins. The result is the
same as testing the rules in order, at the cost of one small regex and two
map lookups per row. The rule table is configuration: it is read once on the
driver behind a size check and compiled into a column expression, so routing
adds no join and no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import DEFAULT_ROUTE

# Upper bound on the number of rules compiled into one expression.
MAX_RULES = 10_000

_META = set("\\^$.|?*+()[]{}")
_SHARD_SUFFIX = "\\d+"


def _is_literal(pattern: str) -> bool:
    return not any(ch in _META for ch in pattern)


@dataclass
class RouteRules:
    """Compiled routing rules."""

    rules: list[tuple[int, str, str]]
    default: str = DEFAULT_ROUTE
    exact: dict[str, int] = field(default_factory=dict)
    shard_prefix: dict[str, int] = field(default_factory=dict)
    general: list[tuple[int, str]] = field(default_factory=list)

    @classmethod
    def from_rows(cls, rows, default: str = DEFAULT_ROUTE) -> "RouteRules":
        rules = sorted((int(r[0]), str(r[1]), str(r[2])) for r in rows)
        out = cls(rules=rules, default=default)
        for rule_no, pattern, _ in rules:
            if _is_literal(pattern):
                out.exact.setdefault(pattern, rule_no)
            elif (pattern.endswith(_SHARD_SUFFIX) and len(pattern) > len(_SHARD_SUFFIX)
                  and _is_literal(pattern[: -len(_SHARD_SUFFIX)])
                  and not pattern[: -len(_SHARD_SUFFIX)][-1].isdigit()):
                out.shard_prefix.setdefault(pattern[: -len(_SHARD_SUFFIX)], rule_no)
            else:
                re.compile(pattern)  # fail early on a malformed rule
                out.general.append((rule_no, pattern))
        return out

    @classmethod
    def from_dataframe(cls, rules_df: DataFrame, default: str = DEFAULT_ROUTE) -> "RouteRules":
        """Read ``rule_no, pattern, destination`` rows; refuses more than MAX_RULES."""
        rows = (rules_df.select("rule_no", "pattern", "destination")
                .limit(MAX_RULES + 1).collect())
        if len(rows) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} routing rules")
        return cls.from_rows(rows, default)

    def destinations(self) -> dict[int, str]:
        return {rule_no: dest for rule_no, _, dest in self.rules}

    # Column expressions -------------------------------------------------

    def rule_no(self, table: Column) -> Column:
        """Lowest matching rule number, or null."""
        candidates = []
        if self.exact:
            candidates.append(F.try_element_at(_literal_map(self.exact), table))
        if self.shard_prefix:
            # The name without its trailing ASCII digits, when it has some.
            prefix = F.regexp_extract(table, r"(?s)\A(.*?)[0-9]+\z", 1)
            has_digits = table.rlike(r"[0-9]\z")
            candidates.append(F.when(has_digits, F.try_element_at(_literal_map(self.shard_prefix), prefix)))
        if self.general:
            chain = None
            for rule_no, pattern in self.general:
                cond = table.rlike(r"\A(?:" + pattern + r")\z")
                chain = F.when(cond, F.lit(rule_no)) if chain is None else chain.when(cond, F.lit(rule_no))
            candidates.append(chain)
        if not candidates:
            return F.lit(None).cast("int")
        expr = candidates[0] if len(candidates) == 1 else F.least(*candidates)
        return F.when(table.isNotNull(), expr.cast("int"))

    def destination(self, rule_no: Column) -> Column:
        """Destination of a rule number; the catch-all for null."""
        dests = self.destinations()
        if not dests:
            return F.lit(self.default)
        return F.coalesce(F.try_element_at(_literal_map(dests), rule_no), F.lit(self.default))

    def route(self, table: Column) -> Column:
        return self.destination(self.rule_no(table))


def _literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def route_by_table(df: DataFrame, rules: RouteRules, table_col: str = "table_name") -> DataFrame:
    """Add ``rule_no`` and ``route`` columns."""
    return (df.withColumn("rule_no", rules.rule_no(F.col(table_col)))
              .withColumn("route", rules.destination(F.col("rule_no"))))
