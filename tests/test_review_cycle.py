"""Tests for user rules, mappings, decisions and actions across successive loads into one store."""

from datetime import timedelta

import pytest

from spendloom.plans import mappings
from spendloom.schemas import RULE_ACTIONS_SCHEMA
from spendloom.sources.store import TableStore
from tests.support import EARLIER, NOW, collect_by_key, make_df, line, write_inputs

LATER = NOW + timedelta(days=90)
BUDGET = [{"cost_breakdown_id": name, "project_id": "p"} for name in ("fuel", "hire")]
RULE_STATE_COLUMNS = ("rule_status", "pending_confirmation_count", "confirmed_count")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def rule(name, **others):
    """Build an active rule with stale counters, using `name` as its ID and requisition number."""
    base = {
        "rule_id": name,
        "pr_number": name,
        "cost_breakdown_id": "fuel",
        "expires_at": LATER,
    }
    return base | dict(zip(RULE_STATE_COLUMNS, ("active", 9, 9), strict=True)) | others


def make_mapping(line_id, rule_id=None, pending=False, **others):
    keys = {
        "mapping_id": f"of {line_id}",
        "po_line_item_id": line_id,
        "rule_id": rule_id,
    }
    return {
        **keys,
        "cost_breakdown_id": "fuel",
        "requires_confirmation": pending,
        **others,
    }


def test_applies_edits_and_ignores_stale_values(spark, tmp_path, store):
    confirmed = make_mapping(
        "1-1", "r", pending=True, mapped_amount=5, decision={"verdict": "confirm"}
    )
    inputs_by_run_time = {
        EARLIER: {"po_mappings": [confirmed], "pr_pre_mappings": [rule("r")]},
        NOW: {
            "po_mappings": [confirmed | {"mapped_amount": 8}],
            "pr_pre_mappings": [
                rule("r", cost_breakdown_id="hire", rule_status="closed")
            ],
        },
    }
    for now, tables in inputs_by_run_time.items():
        data_dir = write_inputs(tmp_path / str(now.month), **tables)
        mappings.apply_confirmations(spark, data_dir, store.root, now)
    columns = ("mapped_amount", "requires_confirmation", "confirmed_at")
    assert collect_by_key(store.read("po_mappings"), "rule_id", *columns) == {
        "r": (8, False, EARLIER)
    }
    rules = collect_by_key(
        store.read("pr_pre_mappings"), "cost_breakdown_id", *RULE_STATE_COLUMNS
    )
    assert rules == {"hire": ("active", 0, 1)}


def test_sync_deletes_missing_mappings_unless_dump_is_truncated(spark, tmp_path, store):
    def sync(rows, force=False):
        report = mappings.sync_mappings(
            make_df(spark, "po_mappings", rows), store.root, force
        )
        return report["missing"], report["expected"], report["refused"]

    def read_state():
        rule_by_line = collect_by_key(
            store.read("po_mappings"), "po_line_item_id", "rule_id"
        )
        return set(rule_by_line), collect_by_key(
            store.read("pr_pre_mappings"), "rule_id", *RULE_STATE_COLUMNS
        )

    dump = [make_mapping(f"2-{n}", "10" if n < 2 else "20") for n in range(20)]
    data_dir = write_inputs(
        tmp_path / "in",
        po_lines=[line("1-1")],
        po_details=[{"po_number": "1", "po_line_item": 1, "requisition_number": "10"}],
        stored_lines=[{"po_line_item_id": "1-1", "po_line_id": "1-1"}],
        pr_pre_mappings=[rule("10"), rule("20")],
        po_mappings=dump,
    )
    mappings.pre_mapping_upkeep(spark, data_dir, store.root)
    all_line_ids = {"1-1", *(row["po_line_item_id"] for row in dump)}

    assert sync(dump[2:]) == (2, 20, True)
    assert read_state() == (
        all_line_ids,
        {"10": ("active", 1, 2), "20": ("active", 9, 9)},
    )
    assert store.read("set_aside/po_mappings").count() == 2

    # One missing row in 20 is exactly the maximum fraction a dump may omit.
    state_after_delete = all_line_ids - {"2-0"}, {
        "10": ("active", 1, 1),
        "20": ("active", 9, 9),
    }
    assert (sync(dump[1:]), read_state()) == ((1, 20, False), state_after_delete)
    assert (sync(dump[1:]), read_state()) == ((0, 19, False), state_after_delete)
    assert collect_by_key(
        store.read(mappings.DELETION_LOG), "po_line_item_id", "dump"
    ) == {"2-0": 2}

    assert sync([], force=True) == (19, 19, False)
    assert read_state() == ({"1-1"}, {"10": ("active", 1, 0), "20": ("active", 0, 0)})


def test_rule_actions_are_applied_idempotently_or_rejected_with_reason(
    spark, tmp_path, store
):
    cases = {
        "unused": ("cancel", None, ("cancelled", 0, 0)),
        "used": ("cancel", "has_mappings", ("active", 9, 9)),
        "closing": ("close", None, ("closed", 1, 0)),
        "waiting": ("confirm_all", None, ("active", 0, 1)),
        "idle": ("confirm_all", "nothing_pending", ("active", 9, 9)),
        "edited": ("edit", None, ("active", 1, 0)),
        "over": ("edit", "not_active", ("expired", 9, 9)),
        "typo": ("cancle", "unknown_action", ("active", 9, 9)),
        "absent": ("close", "unknown_rule", (None, None, None)),
    }
    data_dir = write_inputs(
        tmp_path / "in",
        cost_breakdown=BUDGET,
        pr_pre_mappings=[
            *map(rule, cases.keys() - {"over", "absent"}),
            rule("over", rule_status="expired"),
        ],
        po_mappings=[
            make_mapping(name, name, True)
            for name in ("used", "closing", "waiting", "edited")
        ],
    )
    actions = [
        {"rule_id": name, "rule_action": action, "new_cost_breakdown_id": "hire"}
        for name, (action, *_) in cases.items()
    ]
    for now in (NOW, LATER):
        result_df = mappings.apply_rule_actions(
            make_df(spark, RULE_ACTIONS_SCHEMA, actions), data_dir, store.root, now
        )
        assert collect_by_key(result_df, "rule_id", "refusal", *RULE_STATE_COLUMNS) == {
            name: (rejection_reason, *state)
            for name, (_, rejection_reason, state) in cases.items()
        }
        confirm_result = collect_by_key(
            result_df, "rule_id", "is_replay", "newly_confirmed"
        )["waiting"]
        assert confirm_result == ((False, 1) if now == NOW else (True, 0))
    reassigned_df = result_df.where("cost_breakdown_id = 'hire'")
    assert collect_by_key(reassigned_df, "rule_id", "expires_at") == {"edited": LATER}
    assert collect_by_key(
        store.read("po_mappings"), "rule_id", "cost_breakdown_id", "confirmed_at"
    ) == {
        **dict.fromkeys(("used", "closing", "edited"), ("fuel", None)),
        "waiting": ("fuel", NOW),
    }
    stats_df = mappings.pre_mapping_stats(spark, data_dir, store.root)
    assert collect_by_key(stats_df, *stats_df.columns[:-1]) == {
        "active": (5, 2, 2, 2, 1),
        "closed": (1, 0, 1, 1, 0),
        "expired": (1, 1, 0, 0, 0),
        "cancelled": (1, 1, 0, 0, 0),
    }
