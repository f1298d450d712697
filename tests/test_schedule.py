"""The plan of appeals wins as much as one chosen by value alone, within every deadline."""

import datetime
import os
from collections import Counter, defaultdict

import pytest

from remitflow.operators import worklist
from remitflow.plans import claims_reports
from remitflow.sources.tables import Lookups, read_claim_store
from tests.compare import duck

START = datetime.date(2025, 7, 1)


def most_valuable(appeals, per_day):
    """Largest sum of values: take appeals by value, each if all taken ones can still be worked in time."""
    taken = []
    for value, days in sorted(appeals, reverse=True):
        trial = sorted([*(d for _, d in taken), days])
        if all(i // per_day < d for i, d in enumerate(trial)):
            taken.append((value, days))
    return sum(v for v, _ in taken)


@pytest.mark.parametrize("per_day", [1, 3])
def test_no_plan_wins_more(spark, data_dir, per_day):
    folder = os.path.join(data_dir, "sf0.01")
    lk = Lookups(spark, folder)
    rows = worklist.schedule_appeals(read_claim_store(spark, folder), lk.carc, lk.rules, per_day=per_day).collect()
    queue = duck(folder).execute("SELECT carc_code, route_to_department FROM carc_codes").fetchall()
    open_appeals = {r.Claim_ID: r for r in claims_reports.appealable_denials(spark, folder).collect()}
    reasons = {r.Claim_ID: r.CARC_Code for r in read_claim_store(spark, folder).select("Claim_ID", "CARC_Code").collect()}
    master = {r.CARC_Code: r for r in lk.carc.collect()}
    yields = {r.Payer_ID: r.Payer_Yield_Rate for r in lk.rules.collect()}
    appeals, departments = defaultdict(list), dict(queue)
    for claim, r in open_appeals.items():
        if reasons[claim] in departments and r.Balance_Amount is not None and yields[r.Payer_ID] is not None:
            reason = master[reasons[claim]]
            rate = 50 if reason.Avg_Recovery_Rate is None else reason.Avg_Recovery_Rate
            cost = 30 if reason.Rework_Cost_USD is None else reason.Rework_Cost_USD
            value = float(r.Balance_Amount * yields[r.Payer_ID] * rate / 100 - cost)
            last = datetime.date.fromisoformat(r.Denial_Date_ISO[:10]) + datetime.timedelta(r.Appeal_Deadline_Days)
            if value >= 0.005 and last >= START:
                appeals[departments[reasons[claim]]].append((value, (last - START).days + 1))
    got = defaultdict(float)
    for r in rows:
        got[r.department] += float(r.value)
        assert START <= r.work_day <= r.last_day and r.Claim_ID in open_appeals
    assert max(Counter((r.department, r.work_day) for r in rows).values()) <= per_day
    assert len({r.Claim_ID for r in rows}) == len(rows) > 100
    assert got == pytest.approx({d: most_valuable(a, per_day) for d, a in appeals.items()}, abs=3)


def test_no_open_appeals(spark, small):
    lk = Lookups(spark, small)
    assert worklist.schedule_appeals(read_claim_store(spark, small).where("false"), lk.carc, lk.rules).count() == 0
