"""Marketing channel classification from an ordered rule table.

A rule table lists clauses: a clause belongs to a rule (`rule_no`, `channel`)
and holds tests on `source`, `medium` or `campaign`. A rule matches when any of
its clauses matches and a clause matches when all of its tests hold; the
lowest matching rule names the channel. The table is compiled once into a
single CASE WHEN expression, so classification runs inside whole-stage codegen
with no join and no Python per row.

Test semantics: a NULL value passes only `is_null`; a value holding a line
break fails every other test (the rules describe single-line values); matching
is exact and case-sensitive, so callers lower-case values first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("source", "medium", "campaign")
OPS = ("equals", "contains", "starts_with", "ends_with", "is_null")

# Rule tables are configuration, not data: refuse to compile one that is
# implausibly large instead of pulling an unbounded table to the driver.
MAX_RULE_CLAUSES = 10_000


@dataclass(frozen=True)
class ChannelTest:
    field: str
    op: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class ChannelClause:
    rule_no: int
    channel: str
    tests: tuple[ChannelTest, ...]


def load_channel_rules(rules: DataFrame) -> list[ChannelClause]:
    """Fetch a rule table (clause_id, rule_no, channel, tests) in rule order."""
    rows = (
        rules.select("clause_id", "rule_no", "channel", "tests")
        .limit(MAX_RULE_CLAUSES + 1)
        .collect()
    )
    if len(rows) > MAX_RULE_CLAUSES:
        raise ValueError(f"channel rule table has more than {MAX_RULE_CLAUSES} clauses")
    clauses = []
    for row in sorted(rows, key=lambda r: (r["rule_no"], r["clause_id"])):
        tests = tuple(
            ChannelTest(t["field"], t["op"], tuple(t["values"] or ()))
            for t in (row["tests"] or ())
        )
        for t in tests:
            if t.field not in FIELDS or t.op not in OPS:
                raise ValueError(f"unsupported channel test {t!r} in rule {row['rule_no']}")
        clauses.append(ChannelClause(int(row["rule_no"]), row["channel"], tests))
    return clauses


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def _test_condition(test: ChannelTest, value: Column) -> Column:
    if test.op == "is_null":
        return value.isNull()
    single_line = value.isNotNull() & ~value.contains("\n")
    if test.op == "equals":
        matched = value.isin(list(test.values)) if test.values else F.lit(False)
    elif test.op == "contains":
        matched = _any([value.contains(v) for v in test.values])
    elif test.op == "starts_with":
        matched = _any([value.startswith(v) for v in test.values])
    else:
        matched = _any([value.endswith(v) for v in test.values])
    return single_line & matched


def channel_expression(
    clauses: list[ChannelClause],
    source: Column | str,
    medium: Column | str,
    campaign: Column | str,
) -> Column:
    """CASE WHEN chain giving the channel of (source, medium, campaign)."""
    values = {
        "source": F.col(source) if isinstance(source, str) else source,
        "medium": F.col(medium) if isinstance(medium, str) else medium,
        "campaign": F.col(campaign) if isinstance(campaign, str) else campaign,
    }
    rules: dict[int, tuple[str, list[Column]]] = {}
    for clause in clauses:
        condition = _all([_test_condition(t, values[t.field]) for t in clause.tests])
        channel, conditions = rules.setdefault(clause.rule_no, (clause.channel, []))
        conditions.append(condition)
    chain = None
    for rule_no in sorted(rules):
        channel, conditions = rules[rule_no]
        matched = _any(conditions)
        chain = F.when(matched, F.lit(channel)) if chain is None else chain.when(matched, F.lit(channel))
    return chain if chain is not None else F.lit(None).cast("string")


def classify_channels(
    df: DataFrame,
    clauses: list[ChannelClause],
    source: str = "source",
    medium: str = "medium",
    campaign: str = "campaign",
    output: str = "channel",
) -> DataFrame:
    """Label every row with the channel of its (source, medium, campaign)."""
    return df.withColumn(output, channel_expression(clauses, source, medium, campaign))
