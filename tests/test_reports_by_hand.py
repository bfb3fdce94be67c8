"""Test reports on small synthetic edge-case datasets against manually computed results."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from idmend.queries import catalog
from tests import snapshots
from tests.helpers import to_multiset, march, match, noon, collect_rows, make_conversion

MINUTE = timedelta(minutes=1)
TEST_ORDER = "test12_order3"
CUSTOMER_A_MATCHES = [match("A", "A", 1)]
CASES = {}


def register_case(name, expected, **tables):
    CASES[name] = expected, tables


def make_file_conversion(name, *args, **columns):
    return make_conversion(*args, source_file_name=name, **columns)


register_case(
    "partition_quality",
    raw_conversions=[
        make_conversion(9, loaded=1, unique_key="k"),
        make_conversion(2, None, loaded=1, unique_key=None),
        make_conversion(3, "B", loaded=1, unique_key=None, conversion_id=TEST_ORDER),
        make_conversion(4, "B", loaded=2, unique_key="k"),
        make_conversion(5, "", loaded=2),
        make_conversion(6, sold=None, loaded=3, conversion_id="o"),
        make_conversion(
            7, sold=None, loaded=3, conversion_id="o", shipped_date_utc=noon(1)
        ),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[
        (march(1), 3, 0, 0, "ok"),
        (march(2), 2, 1, 1, "duplicate_keys"),
        (march(3), 2, 0, 2, "missing_identity"),
    ],
)
register_case(
    "rows_in_affected_files",
    conversions=[
        *[
            make_file_conversion("f", seq, customer)
            for seq, customer in enumerate(["A", "B", "B", None])
        ],
        make_file_conversion("g", 4),
        make_file_conversion(None, 5, "B"),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[
        (seq, "f", march(1), f"c{seq}", customer, customer == "B")
        for seq, customer in enumerate(["A", "B", "B", None])
    ],
)
register_case(
    "coverage_warnings",
    conversions=[
        *[
            make_file_conversion("quarter", seq, customer)
            for seq, customer in enumerate("AAAB")
        ],
        make_file_conversion("quarter", 4, "B", conversion_id="c3"),
        *[
            make_file_conversion(None, seq, sold=sale_day)
            for seq, sale_day in enumerate([1, 1, None], start=5)
        ],
        make_file_conversion("clean", 8),
        make_file_conversion("ineligible", 9, None),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[
        ("quarter", 4, 1, 0.25, "warn"),
        (None, 3, 1, 1 / 3, "error"),
        ("clean", 1, 0, 0.0, "ok"),
    ],
)
register_case(
    "utc_only_impact",
    conversions=[
        make_conversion(1, sold=None, shipped_date_utc=noon(1)),
        make_conversion(2, sold=None, demand_date=noon(1)),
        make_conversion(3, sold=None, shipped_date=noon(1)),
        make_conversion(4, "B", sold=None, demand_date=noon(1)),
        make_file_conversion(None, 5, sold=None),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[("web", 4, 3, 3, 2, 1), (None, 1, 0, 0, 0, 0)],
)
register_case(
    "gap_reasons",
    conversions=[
        *[make_conversion(day, sold=day) for day in range(1, 7)],
        make_conversion(7, "B"),
        make_conversion(8, "C"),
        make_conversion(9, "C", sold=None),
    ],
    customer_matches=[
        match("A", "A", 2, 3),
        match("A", None, 5, 5),
        match("A", "A", 9, 8),
        match("B", "B", None),
    ],
    expected=[
        (1, "A", march(1), "before_first"),
        (4, "A", march(4), "between_spans"),
        (6, "A", march(6), "after_last"),
        (7, "B", march(1), "unusable_rows"),
        (8, "C", march(1), "unknown_customer"),
        (9, "C", None, "undated"),
    ],
)
register_case(
    "nearest_identity_for_gaps",
    conversions=[
        make_conversion(1, sold=5),
        make_conversion(2, sold=5),
        make_conversion(3, sold=7),
        make_conversion(4, "B"),
    ],
    customer_matches=[
        match("A", "Y", 1, 2),
        match("A", "X", 2, 2),
        match("A", "W", 8),
        match("A", None, 4, 4),
    ],
    expected=[
        ("A", march(5), "X", 3, "before"),
        ("A", march(7), "W", 1, "after"),
        ("B", march(1), None, None, None),
    ],
)
register_case(
    "customer_id_variants",
    conversions=[
        make_conversion(seq, customer)
        for seq, customer in enumerate([" ÄB ", " ÄB ", "äb", "AB", "\täb", " "])
    ],
    customer_matches=[
        match("äb", "X", 1),
        match("äb", "X", 2),
        match("Äb", "X", None),
        match("", "X", 1),
    ],
    expected=[(" ÄB ", "äb", 2), (" ÄB ", "Äb", 2)],
)
register_case(
    "sample_gaps_for_review",
    conversions=[
        *[make_conversion(seq, "B") for seq in range(22)],
        make_conversion(22),
        make_file_conversion(None, 23, sold=None),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[
        (23, None, "A", "c23", None, 1),
        *[
            (seq, "web", "B", f"c{seq}", march(1), 22)
            for seq in sorted(
                range(22), key=lambda seq: hashlib.md5(b"%d" % seq).digest()
            )[:20]
        ],
    ],
)
register_case(
    "repair_and_recheck",
    conversions=[
        make_conversion(1),
        make_conversion(2, sold=None),
        make_file_conversion(None, 3, "B"),
        make_conversion(4, "C", sold=None, demand_date=noon(1)),
        make_file_conversion(None, 5, "C"),
    ],
    customer_matches=CUSTOMER_A_MATCHES,
    expected=[
        (2, "A", None, "undated"),
        (3, "B", march(1), "no_file"),
        (4, "C", march(1), "no_demand_utc"),
        (5, "C", march(1), "repaired"),
    ],
)
register_case(
    "repair_fanout",
    conversions=[
        make_conversion(0, conversion_id=None),
        *[
            make_conversion(seq, "B", conversion_id=order_id)
            for seq, order_id in enumerate(["o", "o", "p", TEST_ORDER], start=1)
        ],
        make_conversion(5, "C"),
        make_file_conversion(None, 6, "C"),
    ],
    customer_matches=CUSTOMER_A_MATCHES * 2,
    expected=[("A", march(1), 1, 2, 0, 2), ("B", march(1), 4, 0, 2, 8)],
)
register_case(
    "map_overlaps",
    customer_matches=[
        *[match("A", "X", 1, 2), match("A", "Y", 3, 4)],
        *[match("B", "X", 1, 2), match("B", "Y", 3, 4)] * 2,
        *[match("C", "X", 1), match("C", None, 2), match("C", "Y", 5, 5)],
    ],
    expected=[("B", march(1), march(4), 2, False), ("C", march(2), None, 3, True)],
)
register_case(
    "map_gaps",
    customer_matches=[
        match("A", "A", *span)
        for span in [(1, 4), (2, 2), (5, 5), (8, 8), (10, None), (7, 6)]
    ],
    conversions=[
        make_conversion(1, sold=5),
        make_conversion(2, sold=6),
        make_conversion(3, sold=7, conversion_id=TEST_ORDER),
        make_conversion(4, "B", sold=9),
    ],
    expected=[("A", march(6), march(7), 2, 2), ("A", march(9), march(9), 1, 0)],
)
register_case(
    "identity_snapshot_diff",
    customer_matches=[
        *[
            match("A", "X", 30),
            match("B", "X", 0, 29),
            match("C", None, 0),
            match("E", "X", 1, 29),
        ],
        *[
            match("D", "X", 0),
            match("D", None, 30),
            match("D", "Z", 30),
            match("D", "Y", 30),
        ],
    ],
    expected=[
        ("A", None, "X", "added"),
        ("B", "X", None, "dropped"),
        ("C", None, None, "same"),
        ("D", "X", "Y", "moved"),
    ],
)
register_case(
    "profile_load_days",
    raw_conversions=[
        make_conversion(1, "😀😀😀", conversion_id=None),
        make_conversion(2, "  ", conversion_id=None, unique_key="k1"),
        make_conversion(3, "", sold=None, conversion_id=None, unique_key="\t"),
    ],
    expected=[
        (march(1), "unique_key", 3, 0, 0, 2, 2),
        (march(1), "conversion_id", 3, 3, 0, 0, None),
        (march(1), "customer_id", 3, 0, 2, 3, 3),
        (march(1), "source_file_name", 3, 0, 0, 1, 9),
        (march(1), "demand_date_utc", 3, 1, 0, 1, None),
        *[
            (march(1), column, 3, 3, 0, 0, None)
            for column in ("shipped_date_utc", "demand_date", "shipped_date")
        ],
    ],
)
register_case(
    "date_fallback_usage",
    conversions=[
        make_conversion(1, demand_date=noon(1) + 720 * MINUTE),
        make_conversion(2, demand_date=noon(1) + 719 * MINUTE),
        make_conversion(3, sold=None, shipped_date_utc=noon(1), demand_date=noon(2)),
        make_conversion(4, sold=None, demand_date=noon(1), shipped_date=noon(1)),
        make_conversion(5, sold=None, shipped_date=noon(1)),
        make_file_conversion(None, 6, sold=None),
    ],
    expected=[("web/a.csv", 5, 2, 1, 1, 1, 0, 1), (None, 1, 0, 0, 0, 0, 1, 0)],
)
register_case(
    "late_arrivals",
    conversions=[
        *[
            make_conversion(seq, sold=sale_day, loaded=5)
            for seq, sale_day in enumerate([6, 5, 5, -395, None])
        ],
        make_file_conversion(None, 5),
    ],
    expected=[
        ("web", -1, 1, 0.25),
        ("web", 0, 2, 0.75),
        ("web", 400, 1, 1.0),
        (None, 0, 1, 1.0),
    ],
)
DAILY_VOLUMES = dict(enumerate([4, 4, 4, 4, 4, 4, 4, 2, 8, 1, 9, 0, 4], start=1))
register_case(
    "load_volume_outliers",
    conversions=[
        make_conversion(10 * day + i, loaded=day)
        for day, n_rows in DAILY_VOLUMES.items()
        for i in range(n_rows)
    ],
    expected=[
        ("web", march(10), 1, 4, "low"),
        ("web", march(11), 9, 4, "high"),
        ("web", march(12), 0, 4, "absent"),
    ],
)
OFFSETS = [(2, 840.5), (3, 841), (4, 60), (4, -30.5), (5, 60), (5, 60), (5, 0)]
register_case(
    "fill_utc_dates",
    raw_conversions=[
        *[
            make_conversion(day, sold=None, demand_date=noon(day))
            for day in range(1, 6)
        ],
        *[
            make_conversion(
                seq,
                demand_date=noon(day),
                demand_date_utc=noon(day) - offset_minutes * MINUTE,
            )
            for seq, (day, offset_minutes) in enumerate(OFFSETS, start=10)
        ],
    ],
    expected=[
        (1, "web", noon(1), None, None),
        *[
            (day, "web", noon(day), offset_minutes, noon(day) - offset_minutes * MINUTE)
            for day, offset_minutes in [(2, 840), (3, 840), (4, -30), (5, 60)]
        ],
    ],
)
ORDERS_AND_BUYERS = [
    ("x1", "2G"),
    ("x12", "G"),
    ("x12", "G"),
    ("x12G", ""),
    (None, "H"),
    ("", "H"),
    ("y", "H"),
]
register_case(
    "fingerprint_collisions",
    conversions=[
        make_conversion(seq, customer, conversion_id=order_id)
        for seq, (order_id, customer) in enumerate(ORDERS_AND_BUYERS)
    ],
    expected=[("x12G2024-03-01", 2, 3), ("H2024-03-01", 2, 2)],
)
CLAIMS = [("o", "A", 1), ("o", "", 1), ("p", "A", 1), ("p", "A", 2)]
CLAIMS += [("q", "A", 1), ("q", None, None), ("", "A", 1), ("", "B", 2)]
register_case(
    "conversion_id_conflicts",
    conversions=[
        make_conversion(seq, customer, sale_day, conversion_id=order_id)
        for seq, (order_id, customer, sale_day) in enumerate(CLAIMS)
    ],
    expected=[("o", 2, 2, 1, 1), ("p", 2, 1, 2, 1)],
)
register_case(
    "duplicate_conflicts",
    raw_conversions=[
        make_conversion(5, None, unique_key="k", conversion_id="o"),
        make_file_conversion("resent.csv", 6, None, unique_key="k", conversion_id="o"),
        make_conversion(7, "", unique_key="k", conversion_id="o"),
        make_conversion(1, None, loaded=2, unique_key="k", shipped_date=noon(2)),
        make_conversion(8, unique_key=None),
        make_conversion(9, unique_key=None),
    ],
    expected=[
        (7, "k", 5, True, "customer_id"),
        (1, "k", 5, False, "conversion_id,shipped_date"),
    ],
)
register_case(
    "restated_conversions",
    conversions=[
        *[make_conversion(day, sold=day) for day in range(1, 5)],
        make_conversion(5, "B"),
    ],
    customer_matches=[match("A", "X", 1)],
    match_updates=[
        *[(8, "A", "Z", march(2)), (9, "A", "Y", march(2)), (9, "A", "Y", march(2))],
        *[(1, "A", "X", march(3)), (2, "A", None, march(4)), (3, "B", None, march(1))],
    ],
    expected=[(2, march(1), "A", "X", "Y", 9), (4, march(1), "A", "X", None, 2)],
)
BUYER_TABLES = {
    "conversions": [
        *[
            make_conversion(1, "A", 1, conversion_id="o"),
            make_conversion(2, "A", 1, conversion_id="o"),
            make_conversion(3, "B", 2),
            make_conversion(4, "C", 2),
        ],
        *[
            make_conversion(5, "A", None),
            make_conversion(6, "A", 0, conversion_id=TEST_ORDER),
            make_conversion(7, "B", 3),
        ],
    ],
    "customer_matches": [match("B", "A", 2, 2), match("C", None, 1)],
}
register_case(
    "identity_purchase_summary",
    **BUYER_TABLES,
    expected=[
        ("A", 3, 2, 2, march(1), march(2)),
        ("B", 1, 1, 1, march(3), march(3)),
        ("C", 1, 1, 1, march(2), march(2)),
    ],
)
register_case(
    "new_and_returning_identities",
    **BUYER_TABLES,
    expected=[(march(1), 1, 0, 1), (march(2), 1, 1, 2), (march(3), 1, 0, 0)],
)
register_case(
    "order_missing",
    conversions=[
        make_conversion(1, "b", 1),
        make_conversion(2, "B", 2),
        make_conversion(3, "B", 1),
        make_conversion(4, "B", None),
        make_conversion(5, "", 9),
    ],
    expected=[
        ("web/a.csv", customer, f"c{seq}", march(day))
        for seq, customer, day in [
            (5, "", 9),
            (4, "B", None),
            (3, "B", 1),
            (2, "B", 2),
            (1, "b", 1),
        ]
    ],
)
register_case(
    "build_customer_master",
    customer_records=[
        (1, "A", "Old Name", "own@post.example", "1", "Old Street", "111", noon(1)),
        (2, "B", "Tied Name", "none@shop.example", "000", "New Street", None, noon(2)),
        (3, "B", " New Name", "", None, "  ", "333", noon(2)),
        (4, "A", "Undated Name", None, None, None, None, None),
        (5, "", "Nobody", None, "000", None, None, noon(9)),
        *[
            (
                10 + i,
                f"P{i}",
                None,
                "none@shop.example",
                "000" if i else None,
                None,
                "9",
                None,
            )
            for i in range(20)
        ],
    ],
    customer_matches=[
        match("A", "B", 1),
        match("B", "R", 30),
        match("P0", "P1", 1),
        match("P1", "P0", 1),
    ],
    expected=[
        (
            "R",
            4,
            2,
            noon(2),
            " New Name",
            "own@post.example",
            "000",
            "New Street",
            None,
        ),
        *[
            (f"P{i}", 1, 1, None, None, None, "000" if i else None, None, None)
            for i in range(20)
        ],
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_report(name, snapshot_dir):
        return collect_rows(
            catalog.all_queries()[name](
                spark, snapshots.write(snapshot_dir, CASES[name][1])
            )
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(CASES[name][0])


def test_missing_conversions_are_sorted_by_customer_and_date(results):
    assert results["order_missing"].result() == CASES["order_missing"][0]
