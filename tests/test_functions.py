"""Table-driven tests for column functions. All personal data and malformed text are synthetic."""

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tests.support import rows_of
from tillwatch.functions import clock
from tillwatch.functions.numeric import first_digit
from tillwatch.functions.parsing import (
    ALL_TIMESTAMP_FORMATS,
    parse_integer,
    parse_money,
    parse_time,
)
from tillwatch.functions.privacy import hash_ip, mask_email, mask_phone
from tillwatch.functions.text import WHITE_SPACE, is_placeholder, title_case, trim


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"place int, value {data_type}"
    )
    results = dict(rows_of(input_df.select("place", column_fn("value"))))
    assert {case: results[index] for index, case in enumerate(cases)} == cases


def test_trim_strips_unicode_whitespace_only(spark):
    cases = {
        f"{WHITE_SPACE}a\tb{WHITE_SPACE}": "a\tb",
        "\u200bx\x1f": "\u200bx\x1f",
        " ": "",
        None: None,
    }
    assert_maps(spark, trim, cases)


def test_is_placeholder(spark):
    assert_maps(
        spark,
        is_placeholder,
        {" N/A": True, "None": True, "\t": True, "nil": False, None: None},
    )


def test_title_case(spark):
    cases = {
        "D'UL-VA n/a": "D'ul-Va N/A",
        "a`b=c_d.e": "A`b=c_D.E",
        "éva\xa0ЖУК\nx1y": "Éva\xa0Жук\nX1y",
        "--a  b-": "--A  B-",
        "İPEK ΟΔΟΣ": "İpek Οδος",
        "": "",
        None: None,
    }
    assert_maps(spark, title_case, cases)


def test_title_case_skips_regex_split_for_simple_names(spark, monkeypatch):
    monkeypatch.setattr(F, "regexp_extract_all", lambda *_: F.lit(["split"]))
    assert_maps(
        spark,
        title_case,
        {
            " iVO  mcKAY x": " Ivo  Mckay X",
            "a-b": "Split",
            "a\n": "Split",
            "é": "Split",
        },
    )


def test_parse_money(spark):
    valid_cases = {
        "$1,234.50": 1234.5,
        "USD 12.00 ": 12,
        "-5": 5,
        "1e3": 13,
        "12,50": 1250,
        "7.": 7,
        ".5": 0.5,
    }
    invalid_inputs = ["", ".", "1.2.3", "Rs. 4.20", "NaN", "\u0663", "9" * 400, None]
    assert_maps(spark, parse_money, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_integer(spark):
    valid_cases = {"1": 1, "+0": 0, "-007": -7, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        spark,
        parse_integer,
        valid_cases
        | dict.fromkeys(["0.0", "False", "", "1\n", "\u0661", str(2**63), None]),
    )


def test_parse_time(spark):
    valid_cases = {
        "2025-04-07 09:05:03": datetime(2025, 4, 7, 9, 5, 3),
        "04/07/2025 09:05": datetime(2025, 4, 7, 9, 5),
        "07-APR-2025 09:05 pm": datetime(2025, 4, 7, 21, 5),
        "07-sep-2025 12:05 AM": datetime(2025, 9, 7, 0, 5),
        "2025-04-07T09:05:03": datetime(2025, 4, 7, 9, 5, 3),
        "2025-04-07T09:05:03.2": datetime(2025, 4, 7, 9, 5, 3, 200_000),
        "2025-04-07T09:05:03.999999999999": datetime(2025, 4, 7, 9, 5, 3, 999_999),
        # This local time doesn't exist in the session time zone (DST gap).
        "2025-10-05 02:15:00": datetime(2025, 10, 5, 2, 15),
    }
    invalid_inputs = [
        *(
            "2025-02-29 10:00:00",
            "2025-04-07 24:00:00",
            "2025-04-07 23:59:60",
            "04/31/2025 09:05",
            "04/07/2025 24:00",
        ),
        *(
            "07-Apr-2025 00:05 AM",
            "07-Apr-2025 13:05 PM",
            "07-Abc-2025 09:05 PM",
            "2025-4-7 9:05:03",
            "2025-04-07",
        ),
        *(
            "2025-04-07T09:05:03Z",
            "2025-04-07T09:05:03.",
            "2025-04-07 09:05:03.250",
            "1746525600",
            "now",
            "",
            None,
        ),
    ]
    assert_maps(
        spark,
        lambda text: parse_time(text, ALL_TIMESTAMP_FORMATS),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_maps(spark, parse_time, {"04/07/2025 09:05": None})


def test_masking_redacts_pii_and_is_idempotent(spark):
    emails = {
        "kim@post.example": "k***@post.example",
        "😀b@c@d": "😀***@c@d",
        "@x": "@x",
        "plain": "plain",
        None: None,
    }
    phones = {
        "+1 (555) 01-42": "****0142",
        "12-3": "12-3",
        "４５６７": "４５６７",
        None: None,
    }
    for mask, cases in ((mask_email, emails), (mask_phone, phones)):
        assert_maps(spark, mask, cases | {masked: masked for masked in cases.values()})


def test_hash_ip_hashes_all_values_including_empty_and_null(spark):
    addresses = ("192.0.2.1", "", None)
    assert_maps(
        spark,
        hash_ip,
        {
            address: hashlib.sha256(str(address).encode()).hexdigest()
            for address in addresses
        },
    )


def test_first_digit(spark):
    cases = {
        0.07: 7,
        999.99: 9,
        1000.0: 1,
        1e-5: 1,
        8.2e7: 8,
        2e23: 2,
        1e23: 1,
        0.0: 0,
        -7.0: 0,
        None: 0,
    }
    assert_maps(spark, first_digit, cases, "double")


def test_datetime_functions_use_utc(spark):
    sunday_night = datetime(2025, 4, 6, 23, 59, 59, 999_999, timezone.utc)
    pre_epoch_time = datetime(1969, 12, 31, 5, 30, tzinfo=timezone.utc)
    for column_fn, expected in (
        (clock.hour_of_day, (23, 5)),
        (clock.day_of_week, (1, 4)),
        (clock.utc_date, (date(2025, 4, 6), date(1969, 12, 31))),
        (clock.start_of_hour, (datetime(2025, 4, 6, 23), datetime(1969, 12, 31, 5))),
    ):
        assert_maps(
            spark,
            column_fn,
            dict(zip((sunday_night, pre_epoch_time), expected)) | {None: None},
            "timestamp",
        )


def test_minutes_between_truncates_toward_zero(spark):
    def minutes_since_epoch(seconds):
        return clock.minutes_between(
            clock.timestamp_literal(0), F.timestamp_seconds(seconds)
        )

    assert_maps(
        spark,
        minutes_since_epoch,
        {59: 0, 60: 1, -30: 0, -150: -2, None: None},
        "bigint",
    )
