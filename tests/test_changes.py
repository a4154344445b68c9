"""A mixed log of customer operations equals applying its requests one at a time."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from builders import customer, tables

from churnwise.functions.columns import AS_OF
from churnwise.plans.customer_ops import apply_changes
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.schemas import TABLE_NAMES

REQUESTS = "request_id long, customer_id long, operation string, created_at timestamp, credit_score int, age int"


def bank() -> dict[str, list[tuple]]:
    """A made-up bank: shared accounts, an account without holder, alerts of unknown customers."""
    day = dt.datetime(2024, 1, 1)
    people = [customer(i, name=f"P{i}", age=40 + i, tenure=i % 4, prd=1 + i % 5, credit=300 + 70 * i)
              for i in range(1, 9)]
    holders = [(10 + i, i, "primary") for i in range(1, 9)] + [(11, 2, "secondary"), (12, 3, "primary")]
    accounts = [(10 + i, 1, "savings", D(i % 3 * 100), "active", None) for i in range(1, 10)]
    txns = [(100 + i, 10 + i % 10, "debit", D("1.00"), day, "success", None) for i in range(20)]
    alerts = [(50 + i, i, D("60.00"), "Medium", f"old {i}", sent, day, day if sent else None)
              for i, sent in ((1, 0), (2, 1), (3, None), (4, 0), (99, 0))]
    scores = [(i, None if i == 5 else D("60.00"), day) for i in (1, 2, 3, 5, 6, 99)]
    return {"bank_customers": people, "account_holders": holders, "accounts": accounts,
            "account_txns": txns, "churn_alerts": alerts, "churn_predictions": scores}


def risk(c: list, balance) -> D:
    """The rule-based score of a customer row (nobody here is an active member)."""
    age, tenure, products, credit = c[2], c[6], c[7], c[8]
    p = 0.0
    for holds, weight in ((credit < 500, .25), (age > 45, .15), (balance == 0, .15), (products > 3, .2),
                          (True, .15), (tenure < 2, .1)):
        p += weight if holds else 0.0
    p = min(0.99, p + (credit * 7 + age * 13) % 100 / 1000)
    return D(str(round(p * 10000) / 100)).quantize(D("0.01"))


class PlainBank:
    """The same operations, one request at a time."""

    def __init__(self, rows):
        self.people = {r[0]: list(r) for r in rows["bank_customers"]}
        self.scores = {r[0]: r[1] for r in rows["churn_predictions"]}
        self.alerts = {r[1]: [r[0], *r[2:]] for r in rows["churn_alerts"]}
        self.holders, self.txns = list(rows["account_holders"]), list(rows["account_txns"])
        self.accounts = {r[0]: r for r in rows["accounts"]}

    def rescore(self, who):
        if who not in self.people:
            return
        balance = sum(self.accounts[a][3] for a, c, role in self.holders if c == who and role == "primary")
        new, had, old = risk(self.people[who], balance), who in self.scores, self.scores.get(who)
        self.scores[who] = new
        if had and (old is None or old == new):
            return
        if new >= 40:
            kept = self.alerts.get(who, [None] * 7)
            band = "High" if new >= 75 else "Medium"
            text = (f"Score updated for P{who} (ID: {who}): {old}% → {new}% ({band})" if had else
                    f"Customer P{who} (ID: {who}) from India has a churn risk score of {new}% — "
                    f"classified as {band} risk.")
            self.alerts[who] = [kept[0], new, band, text, 0, AS_OF, kept[6]]
        elif who in self.alerts and self.alerts[who][4] == 0 and had:
            del self.alerts[who]

    def delete(self, who):
        held = {a for a, c, _ in self.holders if c == who}
        self.txns = [t for t in self.txns if t[1] not in held]
        self.holders = [h for h in self.holders if h[1] != who]
        left = {a for a, _, _ in self.holders}
        self.accounts = {a: r for a, r in self.accounts.items() if a in left}
        for table in (self.people, self.scores, self.alerts):
            table.pop(who, None)

    def apply(self, request) -> tuple:
        number, who, operation, _, credit, age = request
        outcome, known = "done", who in self.people
        if operation == "update" and (credit or 0) > 900 or operation == "nonsense":
            outcome = "invalid"
        elif operation in ("update", "delete") and not known:
            outcome = "not_found"
        elif operation == "delete":
            self.delete(who)
        elif operation == "action_alert":
            if who in self.alerts and self.alerts[who][4] == 0:
                self.alerts[who][4], self.alerts[who][6] = 1, AS_OF
        else:
            if operation == "update":
                self.people[who][8] = credit or self.people[who][8]
                self.people[who][2] = age or self.people[who][2]
            self.rescore(who)
        return number, who, operation, outcome, self.people[who][8] if who in self.people else None


def invented_log(seed: int, deletions: float) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for number in range(160):
        operation = "delete" if rng.random() < deletions else rng.choice(
            ("update", "update", "action_alert", "rescore", "nonsense"))
        when = None if rng.random() < 0.1 else dt.datetime(2024, 1, rng.randint(1, 28))
        new = {"credit": rng.choice((320, 480, 650, 899, 950)), "age": rng.choice((None, 30, 70))}
        rows.append((number, rng.choice([*range(1, 9), 1, 1, 99, None]), operation, when,
                     *(new.values() if operation == "update" else (None, None))))
    return rows


@pytest.mark.parametrize("seed, deletions", [(1, 0.0), (2, 0.04), (3, 0.15)])
def test_the_log_equals_one_request_at_a_time(spark, seed, deletions):
    rows, log = bank(), invented_log(seed, deletions)
    start = tables(spark, **rows)
    store = new_store(spark, "/nowhere", "changes-test")
    store.commit({n: start.table(n) for n in TABLE_NAMES})
    frame = spark.createDataFrame(log, REQUESTS).repartition(3)
    plain = PlainBank(rows)
    ordered = sorted(log, key=lambda r: (r[3] is not None, r[3] or AS_OF, r[0]))
    expected = {plain.apply(r) for r in ordered}
    assert {tuple(r) for r in apply_changes(store, frame).collect()} == expected

    now = store.tables()
    assert {r[0]: list(r) for r in now.customers.collect()} == plain.people
    assert {r[0]: r[1] for r in now.predictions.collect()} == plain.scores
    found = {r["customer_id"]: [r[0], *r[2:]] for r in now.alerts.collect()}
    assert len({a[0] for a in found.values()}) == len(found)
    fresh = {c for c, a in plain.alerts.items() if a[0] is None}
    assert all(found[c][0] > 149 for c in fresh)
    assert {c: [None if c in fresh else a[0], *a[1:]] for c, a in found.items()} == plain.alerts
    assert {tuple(r) for r in now.holders.collect()} == set(plain.holders)
    assert {r[0] for r in now.accounts.collect()} == set(plain.accounts)
    assert {r[0] for r in now.txns.collect()} == {t[0] for t in plain.txns}

    # The same log again changes nothing.
    assert {tuple(r) for r in apply_changes(store, frame).collect()} == expected
    assert {r[0]: r[1] for r in store.tables().predictions.collect()} == plain.scores
