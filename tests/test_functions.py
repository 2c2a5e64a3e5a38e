"""Test scalar expressions against known examples and a Python reference. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from funnelmart.functions import dates, images, labels, numbers, phones, text
from funnelmart.functions.literals import array_of, literal, one_of
from funnelmart.settings import KeywordRule, Rules, Settings
from tests import by_hand
from tests.conftest import configured
from tests.samples import make_df, table


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    """Check ``expression`` against ``cases``, which maps values of the string column ``x`` to expected results."""
    results_df = make_df(spark, x=pa.array(list(cases), pa.string())).selectExpr(
        "x", expression
    )
    assert dict(results_df.collect()) == cases


def evaluate_expressions(spark, *expressions: str) -> tuple:
    return tuple(spark.sql(f"SELECT {', '.join(expressions)}").collect()[0])


def generate_fuzz_strings(tokens: list[str], max_tokens: int) -> set[str]:
    rng = random.Random(7)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(20_000)
    }


def test_phone_formats_normalize_to_same_key(spark):
    variants = [
        "0370000042",
        "370000042",
        "370000042.0",
        "+84 370 000 042",
        "0084370000042",
        "(037) 000-0042\n",
    ]
    other_phones = {
        "02400000042": "02400000042",
        "2400000042": "+2400000042",
        "+1 202 555 0142": "+12025550142",
    }
    invalid = ["0", "37000004", "0370.000.042", "ask later", "", None, "1" * 16]
    assert_expression_results(
        spark,
        phones.phone_key("x"),
        dict.fromkeys(variants, "0370000042") | other_phones | dict.fromkeys(invalid),
    )


def test_phone_kinds(spark):
    cases = {
        "0370000042": "vn",
        "12025550142": "intl",
        "0": "invalid",
        "no. 5": "empty",
        "later": "empty",
        None: "empty",
    }
    assert_expression_results(
        spark, phones.phone_kind("x", phones.phone_key("x")), cases
    )


def test_phone_key_matches_python_reference(spark):
    inputs = generate_fuzz_strings(
        ["0", "00", "84", "2", "37", "912", "1", "4567", "6", " ", "+", "-", ".", "٣"],
        8,
    )
    assert_expression_results(
        spark, phones.phone_key("x"), {raw: by_hand.phone(raw) for raw in inputs}
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    ],
)
def test_parse_day_accepts_only_day_first_and_iso_formats(spark, settings):
    variants = [
        "03/02/2026",
        "3-2-26",
        "3.2.2026 23:59",
        "2026-2-3",
        "2026-02-03T23:59:59Z",
        "\xa0 03/02/2026\t",
    ]
    invalid = [
        "01/13/2026",
        "30/02/2026",
        "3/2",
        "2026/02/03",
        "3/2/026",
        "46056",
        "1/1/0000",
        " ",
        None,
    ]
    cases = (
        dict.fromkeys(variants, date(2026, 2, 3))
        | dict.fromkeys(invalid)
        | {"3/2/0226": date(226, 2, 3)}
    )
    with configured(spark, settings):
        assert_expression_results(spark, dates.parse_day("x"), cases)


def test_parse_day_matches_python_reference(spark):
    rng = random.Random(3)
    parts = [
        "0",
        "1",
        "02",
        "2",
        "12",
        "13",
        "28",
        "29",
        "31",
        "026",
        "2024",
        "2026",
        "0000",
        "20260",
        "",
        "+1",
        "1 ",
    ]
    affixes = ["", "", "", " ", "\n", "\xa0", "T", " 10:00", "x", "\t1", "-"]
    inputs = {
        "".join(
            map(rng.choice, [affixes, parts, "//-.", parts, "//-.", parts, affixes])
        )
        for _ in range(40_000)
    }
    assert_expression_results(
        spark, dates.parse_day("x"), {raw: by_hand.day(raw) for raw in inputs}
    )


def test_booking_without_year_resolves_on_or_after_chat_date(spark):
    cases = {
        "02/01": date(2026, 1, 2),
        "30 - 12": date(2025, 12, 30),
        "1/1/2020": date(2020, 1, 1),
        "30/02": None,
        "2.1": None,
    }
    assert_expression_results(
        spark, dates.parse_booking_day("x", "DATE '2025-12-30'"), cases
    )
    assert_expression_results(
        spark, dates.parse_booking_day("x", "DATE '2027-06-01'"), {"29/2": None}
    )
    assert_expression_results(
        spark, dates.parse_booking_day("x", "DATE '2028-03-01'"), {"29/2": None}
    )
    assert_expression_results(
        spark,
        dates.parse_booking_day("x", "date(NULL)"),
        {"2/1": None, "2/1/26": date(2026, 1, 2)},
    )


def test_month_parsing(spark):
    variants = ["2026-03", "2026/3", " 3/2026 ", "03-2026", "20/03/2026"]
    assert_expression_results(
        spark,
        dates.parse_month("x"),
        dict.fromkeys(variants, "2026-03")
        | dict.fromkeys(["2026-13", "0/2026", "2026", None]),
    )


def test_seller_dates_and_times_require_strict_formats(spark):
    cases = {
        " 2026-02-03 ": date(2026, 2, 3),
        "2026-2-3": None,
        "2026-02-30": None,
        "2026-02-03 10:00": None,
    }
    assert_expression_results(spark, dates.parse_iso_day("x"), cases)
    assert_expression_results(
        spark,
        dates.is_clock_time("x"),
        {"23:59": True, " 00:00": True, "24:00": False, "9:30": False, None: False},
    )


def test_holidays_split_missing_day_ranges(spark):
    days = array_of([date(2026, 2, day) for day in (1, 4, 8, 15, 22)], "date")
    holidays = [date(2026, 1, 1), date(2026, 2, 18), date(2026, 2, 19)]
    assert evaluate_expressions(
        spark,
        dates.missing_day_ranges(days, holidays, 3),
        dates.missing_day_ranges(array_of([], "date"), [], 3),
    ) == (
        [
            (date(2026, 2, 5), date(2026, 2, 7), 3),
            (date(2026, 2, 9), date(2026, 2, 14), 6),
        ],
        [],
    )


def test_amount_parsing(spark):
    cases = {
        "1.250.000": 1_250_000,
        " 1,250,000\xa0": 1_250_000,
        "-5.000": -5000,
        "1 000": 0,
        "500đ": 0,
        "": 0,
        None: 0,
    }
    assert_expression_results(
        spark,
        numbers.amount_or_zero("x"),
        cases | {str(2**63 - 1): 2**63 - 1, str(2**63): 0},
    )
    inputs = generate_fuzz_strings(
        ["0", "12", "999999999", ".", ",", "-", "+", " ", "\xa0", "\n", "e", "\x01"], 6
    )
    assert_expression_results(
        spark, numbers.parse_amount("x"), {raw: by_hand.amount(raw) for raw in inputs}
    )


def test_ratios_round_half_to_even_and_are_null_when_undefined(spark):
    midpoint_exprs = [
        numbers.integer_ratio("5", "2"),
        numbers.integer_ratio("7", "2"),
        numbers.ratio("1015", "1000", 2),
        numbers.ratio("1", "8", 2),
    ]
    assert evaluate_expressions(spark, *midpoint_exprs) == (2, 4, 1.02, 0.12)
    assert (
        evaluate_expressions(
            spark,
            numbers.ratio("1", "0"),
            numbers.percent("1", "-1"),
            numbers.unit_cost("0", "5"),
        )
        == (None,) * 3
    )


def test_keys_ignore_case_and_spacing_but_not_accents(spark):
    assert_expression_results(
        spark,
        text.label_key("x"),
        {" khách \t\xa0cũ\n": "KHÁCH CŨ", "khach\xa0cu": "KHACH CU", " ": "", None: ""},
    )
    assert_expression_results(
        spark,
        text.name_key("x"),
        {" Mai  ANH (2)": "mai anh (2)", "\xa0": None, None: None},
    )


def test_slugs(spark):
    assert_expression_results(
        spark,
        text.slug("x"),
        {"Lễ Tân": "le_tan", "Đêm (ca 2)": "dem_ca_2", "Lễ  Ưu 🌸": "le_uu", "?": ""},
    )


def test_merge_notes_skips_blank_values(spark):
    assert_expression_results(
        spark,
        text.merge_notes({"a": "x", "b": "' '", "c": "x"}),
        {" ok ": "a: ok | c: ok", "": None, None: None},
    )


def test_rule_order_sets_precedence_regardless_of_matched_column(spark):
    cases = {"tiktok ads": "Tiktok", "giới thiệu": "Facebook", None: "Facebook"}
    assert_expression_results(
        spark, labels.channel(labels.origin_text("'Fanpage'", "x"), Rules()), cases
    )
    assert_expression_results(
        spark,
        labels.channel(labels.origin_text("'khách'", "x"), Rules()),
        {"cũ": "other", "instgram": "Instagram"},
    )


def test_product_categories(spark):
    cases = {
        "xóa mày": "laser_removal",
        "Khóa plasma": "course",
        "plasma": "other",
        "nan": "unknown",
        " ": "other",
        None: "unknown",
    }
    assert_expression_results(
        spark, labels.product_category("upper(x)", Rules()), cases
    )


def test_rules_are_loaded_from_settings(spark):
    settings = Settings.from_json(
        {
            "as_of": "2027-02-01T06:00",
            "rules": {"channels": [{"label": "Ma's \\ list", "any_of": ["o'clock"]}]},
        }
    )
    assert_expression_results(
        spark,
        labels.channel("upper(x)", settings.rules),
        {"5 O'Clock": "Ma's \\ list", "tiktok": "other"},
    )
    assert_expression_results(
        spark, labels.channel("upper(x)", Rules(channels=())), {"tiktok": "other"}
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="no field windows_start"):
        Settings.from_json({"as_of": "2027-02-01", "windows_start": "2026-01-01"})
    with pytest.raises(ValueError, match="expected a list"):
        Settings.from_json({"as_of": "2027-02-01", "known_gaps": "2025-12"})
    with pytest.raises(ValueError, match="no keywords"):
        KeywordRule("anything")


def test_literals_round_trip_through_sql_parser(spark):
    values = (
        "it's \\ ${spark.app.name} \n🌸",
        date(2026, 1, 1),
        datetime(2026, 1, 1, 6, 15),
        Decimal("0.85"),
        1e-7,
        -3,
        True,
        None,
    )
    assert evaluate_expressions(spark, *map(literal, values)) == values
    assert_expression_results(
        spark, one_of("x", ["a", None]), {"a": True, "b": False, None: True}
    )
    assert_expression_results(spark, one_of("x", ["a"]), {"a": True, None: False})


def test_checksums_cover_exactly_the_business_fields(spark):
    records = [
        {"name": 'Q "x" \\ / \n\t\r 🌸 Lễ', "revision": 3},
        {"name": ""},
        {"lead_id": "only audit columns"},
    ]
    checksums_df = table(spark, "leads", records).selectExpr(
        images.checksum(), f"{images.row_image()} = {images.empty_row_image()}"
    )
    assert checksums_df.collect() == [
        (by_hand.checksum(record), not record.get("name")) for record in records
    ]
