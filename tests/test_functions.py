from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from launchcohort.functions import (
    actions_or_empty,
    cohort_label,
    name_contains,
    parse_count,
    parse_iso_date,
    parse_money,
    parse_ratio,
    purchase_count,
    purchase_types,
    purchase_value,
    week_offset,
)
from launchcohort.functions.text import like_pattern


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_counts_truncate_and_junk_is_zero(spark):
    got = _one(spark, parse_count, ["12.7", "", None, "nan", "N/A", "-", " 12", "-2.9", "1e3",
                                    "1e400", "9223372036854775807", "2.9999999", ".5", "+7"])
    assert got == [12, 0, 0, 0, 0, 0, 0, -2, 1000, 0, 9223372036854775807, 2, 0, 7]


def test_money_and_ratio(spark):
    assert _one(spark, parse_money, ["15.89", "", "abc", "1e400", "1.5e2", "Infinity"]) == [
        Decimal("15.890000"), Decimal(0), Decimal(0), Decimal(0), Decimal("150.000000"), Decimal(0)]
    assert _one(spark, parse_ratio, ["0.887902", "nan", "1e400", None]) == [0.887902, 0.0, 0.0, 0.0]


def test_iso_dates_only(spark):
    got = _one(spark, parse_iso_date, ["2026-11-03", "2026/11/03", "03.11.2026", "2026-11-3",
                                       "2026", "", None, "2026-02-30", "2026-11-03\n"])
    assert got == [date(2026, 11, 3)] + [None] * 8


# Action lists made up for the tests: overlapping purchase types, junk values and non-lists.
def test_purchase_folds(spark):
    cases = [
        ('[{"action_type":"purchase","value":"2.9"},{"action_type":"OMNI_PURCHASE","value":"1.9"},'
         '{"action_type":"link_click","value":"50"}]', 3, Decimal("4.8"), 2),
        ('[{"action_type":"purchase","value":"abc"},{"action_type":"purchase"},'
         '{"action_type":"purchase","value":"2"}]', 2, Decimal("2"), 3),
        ('[{"action_type":null,"value":"5"},{"action_type":"purchase","value":"nan"}]', 0, Decimal(0), 1),
        ('[{"action_type":"purchase","value":"1e400"},{"action_type":"purchase","value":"n/a"}]', 0, Decimal(0), 2),
        (None, 0, Decimal(0), 0),
        ("[]", 0, Decimal(0), 0),
        ('"unavailable"', 0, Decimal(0), 0),
        ('{"action_type":"purchase","value":"1"}', 0, Decimal(0), 0),
        ('[{"action_type":"purchase","value":"1"}', 0, Decimal(0), 0),
        ('[1, {"action_type":"purchase","value":"4"}]', 4, Decimal(4), 1),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    a = actions_or_empty(F.col("s"))
    got = df.select(purchase_count(a), purchase_value(a), purchase_types(a)).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2], c[3]) for c in cases]


def test_actions_or_empty_shapes(spark):
    df = spark.createDataFrame(
        [('[{"action_type":"x","value":"1","7d_click":"2"}, 7, null]',), ("{}",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(actions_or_empty(F.col("s"))).collect()]
    assert [tuple(e) for e in got[0]] == [("x", "1"), (None, None), (None, None)]
    assert got[1] == [] and got[2] == []


def test_text_after_a_list_makes_it_invalid(spark):
    sale = '[{"action_type":"purchase","value":"3"}]'
    nested = '[{"action_type":"purchase","value":"3","seen":[1],"x":2}]'
    texts = [sale, f" {sale} ", f'{sale},"x":1', f'{sale},"x":[1]', f'{sale},"l":{sale}', f"{sale} x", f"{sale},{sale}", nested]
    counts = _one(spark, lambda c: purchase_count(actions_or_empty(c)), texts)
    assert counts == [3, 3, 0, 0, 0, 0, 0, 3]


def test_anchored_type_is_exact(spark):
    df = spark.createDataFrame(
        [('[{"action_type":"purchase","value":"1"},{"action_type":"omni_purchase","value":"1"},'
          '{"action_type":"Purchase","value":"1"}]',)], "s string")
    r = df.select(purchase_count(actions_or_empty(F.col("s")), "purchase", exact=True)).first()
    assert r[0] == 1


def test_name_contains_wildcards(spark):
    names = ["Brand | TESTING", "Testing 25 – Ñew", "x_testing", None, "Test | Broad", "te%sting"]
    assert _one(spark, lambda c: name_contains(c, "testing"), names) == [True, True, True, False, False, False]
    assert _one(spark, lambda c: name_contains(c, "t*ing"), ["Testing", "t ring", "tg"]) == [True, True, False]
    assert _one(spark, lambda c: name_contains(c, "te_t"), ["Test", "text", "tet"]) == [True, True, False]
    assert like_pattern("a\\b") == "%a\\\\b%"


def test_week_offset_and_label(spark):
    assert _one(spark, week_offset, [0, 6, 7, 27, -1], "int") == [1, 1, 2, 4, 0]
    assert _one(spark, cohort_label, [date(2026, 11, 2), date(2024, 10, 28)], "date") == ["02-Nov-26", "28-Oct-24"]


def _truncated(text):
    """Brute force: exact decimal value of valid number text truncated toward zero, else 0."""
    import re
    from decimal import Decimal, InvalidOperation

    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return 0
    try:
        v = int(Decimal(text))
    except (InvalidOperation, OverflowError):
        return 0
    return v if -(2**63) <= v < 2**63 else 0


def test_count_truncation_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    digits = st.text("0123456789", min_size=0, max_size=22)
    number = st.builds(
        lambda sg, a, frac, e: f"{sg}{a}{frac}{e}",
        st.sampled_from(["", "+", "-"]),
        digits,
        st.one_of(st.just(""), digits.map(lambda d: "." + d)),
        st.one_of(st.just(""), st.builds(lambda c, s, n: f"{c}{s}{n}", st.sampled_from("eE"),
                                         st.sampled_from(["", "+", "-"]), st.integers(0, 45))),
    )
    samples = []

    @settings(max_examples=400, database=None, derandomize=True)
    @given(st.one_of(number, st.text(max_size=6)))
    def collect(s):
        samples.append(s)

    collect()
    samples += ["9223372036854775807", "9223372036854775808", "-9223372036854775808",
                "0.0000000000000000000012e22", "9.99999999999999999e2", "1e18", "1e19", "00012", "-0.5"]
    got = _one(spark, parse_count, samples)
    assert got == [_truncated(s) for s in samples]


def _money(text):
    """Brute force: valid finite number text as decimal(18,6) (half up), else 0."""
    import re
    from decimal import ROUND_HALF_UP, Decimal

    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return Decimal(0)
    v = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1e12") else Decimal(0)


def test_money_matches_brute_force(spark):
    samples = ["15.89", "+7", ".5", "5.", "-0.0000005", "0.0000015", "1.5e2", "2.5E-7", "999999999999.9999994",
               "999999999999.9999995", "1000000000000", "-12.3456789", "1e11", "0e0", "00.10"]
    got = _one(spark, parse_money, samples)
    assert got == [_money(s) for s in samples]


def test_report_scan_presets(spark, sf001):
    from launchcohort.sources.tables import insight_report_scan, read_table

    rows = read_table(spark, sf001, "insight_rows")
    assert insight_report_scan(rows, date_preset="yesterday", as_of="2026-12-01").count() == 0
    two_weeks = insight_report_scan(rows, date_preset="yesterday", as_of="2026-11-30", rolling_days=14)
    assert two_weeks.count() == insight_report_scan(rows, "2026-11-16", "2026-11-29").count() > 0
