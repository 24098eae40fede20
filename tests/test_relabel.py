"""Changed channel rules on kept tables, against full builds under these rules."""

import pytest

from events import event, frame
from webtrail.functions.channels import ChannelClause, ChannelTest
from webtrail.plans import build
from webtrail.plans.relabel import apply_channel_rules
from webtrail.sources.tables import read_table

DAY = "2024-01-08"


def rule(number, channel, field, *values):
    return ChannelClause(number, channel, (ChannelTest(field, "equals", values),))


OLD = [rule(1, "mail", "medium", "email"), rule(2, "ads", "medium", "cpc")]
NEW = [rule(0, "partner", "medium", "email", "referral"), OLD[1]]


def contents(spark, tables):
    return {name: sorted(map(str, read_table(spark, path).collect())) for name, path in vars(tables).items()}


@pytest.fixture
def kept(spark, tmp_path):
    """Builds the tables from made-up sessions, each with the medium that led to it."""
    raw = frame(spark, [
        event(f"2024-01-0{4 + n % 3} 1{n}:00", name, device=f"d{n}", session=n, login=f"c{n}", source=("x", medium, None),
              transaction=sale if name == "purchase" else None, params={"source": "x", "medium": medium, "entrances": 1})
        for n, (medium, sale) in enumerate([("email", ("t", 5.0)), ("cpc", None), ("referral", None), ("email", None)])
        for name in ["session_start", "page_view", *(["purchase"] if sale else [])]
    ])

    def build_tables(name, rules):
        tables = build.KeptTables(*(str(tmp_path / f"{name}-{t}") for t in ("sessions", "report", "identity", "profile")))
        build.refresh_all(spark, raw, rules, tables, DAY)
        return tables

    return raw, build_tables


def test_tables_equal_full_builds_and_can_go_back(spark, kept):
    raw, build_tables = kept
    tables = build_tables("kept", OLD)
    before, wanted = contents(spark, tables), contents(spark, build_tables("fresh", NEW))
    assert before != wanted
    moves = lambda rules: {(r.old_channel, r.new_channel): (r.sessions, r.transactions, r.revenue)
                           for r in apply_channel_rules(spark, rules, tables, DAY).collect()}
    changed = {("mail", "partner"): (2, 1, 5.0), ("ads", "ads"): (1, 0, 0.0), (None, "partner"): (1, 0, 0.0)}
    assert moves(NEW) == changed
    assert contents(spark, tables) == wanted
    assert all(old == new for old, new in moves(NEW))
    # The finished daily run is still known, so repeating it changes nothing.
    build.refresh_all(spark, raw, NEW, tables, DAY)
    assert contents(spark, tables) == wanted
    moves(OLD)
    assert contents(spark, tables) == before
