"""All sites and URL lists in these tests are synthetic."""

import random
from datetime import timedelta

from shiptally.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.llm.support import collect_by_id, make_df, with_conflicting_columns
from tests.support import START, rows

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def day(offset: int):
    return START + timedelta(days=offset)


def test_validity_intervals_end_at_next_entry_or_expiry(spark):
    entries = [
        ("spam", "Bad.example", "block", day(1)),
        ("spam", "bad.example", "block", day(1), day(2)),
        ("spam", "*.bad.example", "remove", day(3)),
        ("spam", "bad.example", "remove", day(5)),
        ("spam", "bad.example", "BLOCK", day(5), day(6)),
        ("spam", "bad.example", "allow", day(8)),
        (None, "bad.example", "block", day(2)),
        ("void", "bad.example", "block", day(2), day(2)),
        ("spam", "bad.example", "ponder", day(2)),
        ("spam", "bad.example", "block", None),
        ("spam", "", "block", day(2)),
        (),
    ]
    intervals = build_validity_intervals(make_df(spark, entries * 2, ENTRIES_SCHEMA))
    assert rows(intervals, "rule.list_name", "valid_from", "valid_to", "action") == [
        ("", day(2), None, "block"),
        ("spam", day(1), day(3), "block"),
        ("spam", day(5), day(6), "block"),
        ("spam", day(8), None, "allow"),
    ]


def test_decisions_match_list_replay_as_of_capture_time(spark):
    rng = random.Random(6)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/r"]
    captures = [
        (n, rng.choice(hosts), rng.choice(paths), day(rng.randrange(30)))
        for n in range(400)
    ]
    entries = [
        (rng.choice("lm"), rng.choice(hosts), rng.choice(paths), rng.choice(ACTIONS))
        + (day(start), rng.choice([None, day(start + 4)]))
        for start in rng.choices(range(30), k=60)
    ]

    def reference_decision(host: str, path: str, as_of) -> tuple:
        latest = {}
        sorted_entries = sorted(
            entries, key=lambda e: (e[4], ACTIONS.index(e[3]), e[5] or day(99))
        )
        for name, domain, prefix, action, listed_at, expires_at in sorted_entries:
            matches = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if matches and listed_at <= as_of:
                latest[name, domain, prefix] = (
                    action if as_of < (expires_at or day(99)) else "remove"
                )
        active_rules = [
            (len(domain), len(prefix), action == "block", name, domain + prefix)
            for (name, domain, prefix), action in latest.items()
            if action != "remove"
        ]
        *_, blocked, name, pattern = max(active_rules, default=(False, None, None))
        return not blocked, name, pattern

    evaluated_df = evaluate_captures(
        make_df(
            spark,
            [(n, f"https://{h}{p}?x=1", t) for n, h, p, t in captures],
            CAPTURES_SCHEMA,
        ),
        make_df(
            spark,
            [(name, h + p, *rest) for name, h, p, *rest in entries],
            ENTRIES_SCHEMA,
        ),
    )
    expected = {n: reference_decision(*capture) for n, *capture in captures}
    assert collect_by_id(evaluated_df, "kept", "list_name", "pattern") == expected


def test_drop_blocked_handles_edge_case_urls_and_interval_boundaries(spark):
    blocked = [
        "bad.test",
        " HTTP://user:pw@WWW.Bad.Test.:8080/x",
        "//bad.test#top",
        "https://" + "a." * 50_000 + "bad.test/" + "b/" * 50_000,
        "https://ok.test//ads/1?q",
        "http://[2001:db8::1]:80/",
    ]
    allowed = [
        None,
        "",
        "://",
        "notbad.test",
        "bad.test.org",
        "ok.test/adsl",
        "ok.test/?u=bad.test",
    ]
    captures = [(n, url, day(1)) for n, url in enumerate(blocked + allowed)]
    captures += [
        (n, "bad.test", time) for n, time in [(20, day(0)), (21, day(2)), (None, None)]
    ]
    captures = with_conflicting_columns(make_df(spark, captures * 2, CAPTURES_SCHEMA))
    patterns = "bad.test", "ok.test/ads", "[2001:db8::1]"
    entries = make_df(
        spark, [("l", p, "block", day(1), day(2)) for p in patterns], ENTRIES_SCHEMA
    )
    filtered_df = drop_blocked(captures, with_conflicting_columns(entries))
    assert filtered_df.schema.names == captures.schema.names
    assert rows(filtered_df, "page_id") == [
        (n,) for n in (None, *range(6, 13), 20, 21) for _ in "ab"
    ]


def test_empty_entries_block_nothing_and_empty_captures_return_no_rows(spark):
    captures = make_df(spark, [(1, "bad.test", day(1))], CAPTURES_SCHEMA)
    entries = make_df(spark, [("l", "bad.test", "block", day(0))], ENTRIES_SCHEMA)
    assert collect_by_id(evaluate_captures(captures, entries.limit(0)), "kept") == {
        1: True
    }
    assert evaluate_captures(captures.limit(0), entries).isEmpty()
