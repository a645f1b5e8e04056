"""Test voucher uplift against a daily panel reference and simulated data with a known effect."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.compare import run_sql
from tests.made_up import FIRST_DAY, create_ledger_df
from tillroll.models.uplift import voucher_uplift
from tillroll.queries.sql_parts import DATED
from tillroll.sources.tables import load


def overall(uplift_df):
    return uplift_df.where("period = 'all'").first()


def simulate_shoppers(effect):
    """Generate ledger rows in which each voucher adds one purchase worth `effect`.

    Frequent shoppers earn most of the vouchers, which introduces selection bias.
    """
    rng, events = random.Random(5), []
    for member in range(3000):
        rate = rng.choice([0.01, 0.03, 0.1])
        for day in range(300):
            if rng.random() < rate:
                events.append((member, day, "Purchase", "Payment", 20))
                if rng.random() < 0.1:
                    events.append((member, day + 2, "Activation", "Loyalty Voucher", 5))
                    if effect:
                        events.append((member, day + 9, "Purchase", "Payment", effect))
    return [
        (
            seq,
            str(member),
            FIRST_DAY + timedelta(day),
            trx_type,
            device,
            str(value),
            "0",
        )
        for seq, (member, day, trx_type, device, value) in enumerate(events)
        if day < 300
    ]


@pytest.mark.parametrize("effect", [0, 15])
def test_recovers_known_effect_despite_selection_bias(spark, effect):
    result = overall(voucher_uplift(create_ledger_df(spark, simulate_shoppers(effect))))
    assert result.matched > 0.8 * result.recipients
    assert result.uplift == pytest.approx(effect, abs=2)
    assert result.standard_error < 1


@pytest.mark.parametrize(("campaign_days", "spent_after"), [(1, 7), (7, 1), (7, 14)])
def test_recovers_effect_with_staggered_treatment(spark, campaign_days, spent_after):
    rng, events = random.Random(6), []
    for member in range(3000):
        rate = rng.choice([0.01, 0.03, 0.1])
        events += [
            (member, day, "Purchase", 20) for day in range(260) if rng.random() < rate
        ]
        if rng.random() < 0.6:
            day = 200 + rng.randrange(campaign_days)
            events += [
                (member, day, "Activation", 5),
                (member, day + spent_after, "Purchase", 30),
            ]
    lines = (
        f"{m} {FIRST_DAY + timedelta(day)} {trx_type} {value}"
        for m, day, trx_type, value in events
    )
    result = overall(voucher_uplift(create_ledger_df(spark, "\n".join(lines))))
    assert result.uplift == pytest.approx(30, rel=0.15)


def test_uplift_matches_daily_panel_reference(spark, awkward_dir):
    rows = run_sql(awkward_dir, f"SELECT * FROM {DATED}").to_pylist()
    last_date = max(row["date"] for row in rows)
    spend = defaultdict(lambda: defaultdict(int))
    recipients = set()
    for row in rows:
        if row["trx_type"] == "Purchase":
            spend[row["member"]][row["date"]] += row["value"]
        issues_credit = row["device"] == "Loyalty Voucher" and row["value"] > 0
        if row["trx_type"] == "Activation" and issues_credit:
            recipients.add((row["member"], row["date"]))

    def get_daily_spend(member, day, start, end):
        return [
            s
            for d, s in spend.get(member, {}).items()
            if start <= (d - day).days <= end
        ]

    def count_voucher_days(member, day, start, end):
        return sum(
            (member, day + timedelta(n)) in recipients for n in range(start, end + 1)
        )

    def get_stratum(member, day):
        recent = get_daily_spend(member, day, -14, 0)
        past = get_daily_spend(member, day, -179, 0)
        covariates = ((max(sum(past), 0), 1), (len(recent), 2), (len(past), 2))
        buckets = (
            math.floor(math.log2(value + 1) * scale) for value, scale in covariates
        )
        return (*buckets, count_voucher_days(member, day, -27, -1) > 0)

    def get_metrics(member, day):
        totals = (
            float(sum(get_daily_spend(member, day, *span)))
            for span in ((1, 28), (-179, 0))
        )
        return np.array([*totals, count_voucher_days(member, day, 0, 14)])

    diffs, weights = [], []
    for member, day in recipients:
        strata = {
            m: get_stratum(m, day) for m in spend if get_daily_spend(m, day, -179, 0)
        }
        controls = [m for m in strata if (m, day) not in recipients]
        if member in strata and controls and (last_date - day).days >= 28:
            pools = (
                [c for c in controls if strata[c][:n] == strata[member][:n]]
                for n in (4, 2, 1)
            )
            matches, treated = next(filter(None, pools), controls), get_metrics(
                member, day
            )
            diffs.append(
                treated - np.mean([get_metrics(c, day) for c in matches], axis=0)
            )
            baseline_spend = max(fmean(get_metrics(c, day)[1] for c in controls), 1)
            weights.append(1 / (1 + (treated[1] / baseline_spend / 4) ** 2))
    extra_spend, prior_gap, extra_vouchers = np.average(diffs, axis=0, weights=weights)

    result = overall(voucher_uplift(load(spark, awkward_dir, "coded_ledger")))
    assert (result.recipients, result.matched) == (len(recipients), len(diffs))
    assert 0 < result.pooled < result.matched
    assert result.uplift == pytest.approx(extra_spend / extra_vouchers)
    assert result.prior_gap == pytest.approx(prior_gap * 28 / 180)


def test_returns_no_estimate_without_vouchers(spark, empty_dir):
    assert voucher_uplift(load(spark, empty_dir, "coded_ledger")).isEmpty()
