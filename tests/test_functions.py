"""Check text field parsing and the exact and single-precision discount calculations."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from innledger.functions.money import discounted, discounted_single_precision, money
from innledger.functions.text import parse_text, get_parse_error
from innledger.schema import FIELDS
from tests.support.datasets import assert_same_rows

# Per column: valid inputs mapped to their parsed values, and synthetic invalid inputs grouped by parse error.
PARSING_CASES = {
    "dining_date": (
        {
            "7-Sep-2018": date(2018, 9, 7),
            " 07-sEP-2018 ": date(2018, 9, 7),
            "29-Feb-2020": date(2020, 2, 29),
        },
        {
            "malformed": [
                "",
                "29-Feb-2018",
                "0-Sep-2018",
                "7-Set-2018",
                "7-Sep-18",
                "2018-09-07",
                "7-Sep-2018\n",
            ]
        },
    ),
    "time_s": (
        {"0:00": 0, "8:30": 30600, " 08:30 ": 30600, "23:59": 86340},
        {
            "malformed": [
                "",
                "24:00",
                "8:60",
                "8:5",
                "8.30",
                "08:30:00",
                "99999999999:00",
            ]
        },
    ),
    "seats": (
        {"+4": 4, "-0": 0, " 32767 ": 32767, "-32768": -32768, "0" * 60 + "7": 7},
        {
            "malformed": ["", "4.0", "1e2", "３", "\t4", "4 4"],
            "out_of_range": ["32768", "-32769", "9" * 500],
        },
    ),
    "price_per_seat": (
        {
            "12.505": Decimal("12.51"),
            "-12.505": Decimal("-12.51"),
            "999.994": Decimal("999.99"),
            "0.004" + "9" * 60: 0,
            "0" * 60 + "1": 1,
        },
        {
            "malformed": ["12,50", ".5", "5.", "NaN", "€5"],
            "out_of_range": ["999.995", "-1000", "9" * 500 + ".5"],
        },
    ),
    "booking_id": (
        {
            "": "",
            " ab": " ab",
            "ABCD1234   ": "ABCD1234",
            "𝐂" * 8: "𝐂" * 8,
            "ab\t": "ab\t",
        },
        {"too_long": ["ABCD12345", " ABCD1234", "x" * 20_000]},
    ),
}


@pytest.mark.parametrize("column", PARSING_CASES)
def test_text_parsing_returns_value_or_error(spark, column):
    valid_cases, invalid_cases = PARSING_CASES[column]
    expected = [
        (None, None, None),
        *((text, value, None) for text, value in valid_cases.items()),
    ]
    expected += [
        (text, None, error) for error, texts in invalid_cases.items() for text in texts
    ]
    raw_df = spark.createDataFrame([row[:1] for row in expected], "raw string")
    parsed_df = raw_df.select(
        "raw", parse_text("raw", FIELDS[column]), get_parse_error("raw", FIELDS[column])
    )
    assert_same_rows(parsed_df, expected)


def test_both_discount_rules_match_python_for_every_percentage(spark):
    def round_half_up(amount: Decimal, scale: int) -> Decimal:
        return amount.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)

    grid_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS step", "smallint(id % 100) AS pct"
    )
    grid_df = grid_df.select(money("step * 12.55").alias("gross"), "pct")
    rows = grid_df.select(
        "*", discounted("gross", "pct"), discounted_single_precision("gross", "pct")
    ).collect()
    for gross, pct, exact, legacy in rows:
        assert exact == round_half_up(gross * (100 - pct) / 100, 2)
        assert legacy == round_half_up(
            round_half_up(
                Decimal(float(gross) * float(np.float32((100 - pct) / 100))), 10
            ),
            2,
        )
    assert {abs(exact - legacy) for _, _, exact, legacy in rows} == {0, Decimal("0.01")}
