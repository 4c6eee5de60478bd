"""Unit tests for column expressions on individual values. Malformed inputs are synthetic."""

import hashlib
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from cutbook.functions import cleaning
from cutbook.functions.hashing import has_hash_collision_risk, row_hash, transaction_id
from cutbook.functions.instants import load_month, utc_date
from cutbook.functions.money import exact_average
from cutbook.functions.text import cast_to_string
from cutbook.plans.staging import TYPE_SPELLINGS, clean
from tests.scenario import CUTS, make_raw_df
from tests.support import apply_column_function, table, collect_tuples

MARCH_5 = date(2024, 3, 5)
CLEANING_CASES = {
    cleaning.blank_to_null: {
        " CDT ": "CDT",
        "": None,
        "  ": None,
        None: None,
        "\ta ": "\ta",
    },
    cleaning.normalize_name: {" ACME  SA ": "acme  sa", "ÓPTICA": "óptica", " ": None},
    cleaning.normalize_label: {
        " RENTA \t Fija\n": "renta fija",
        "a  b": "a b",
        "a\vb": "a b",
        "a\fb": "a b",
        "a\rb": "a b",
        "a b": "a b",
        "\t": None,
    },
    cleaning.parse_date: {
        "2024-03-05": MARCH_5,
        "05/03/2024": MARCH_5,
        "2024-03-05T23:00:00-05:00": MARCH_5,
        "2024-03-05junk": MARCH_5,
        **dict.fromkeys(
            ["5/3/2024", "2024/03/05", " 2024-03-05", "05/03/2024 10:00", "soon"]
        ),
        **dict.fromkeys(
            ["05/03/2024\n", "31/02/2024", "2024-02-30", "03/25/2024", "0000-01-01"]
        ),
    },
    cleaning.parse_amount: {
        "007": Decimal("7.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "-0.001": Decimal("0.00"),
        "0" * 60 + "1.004" + "9" * 60: Decimal("1.00"),
        **dict.fromkeys(["+5", ".5", "5.", "1e3", "1,000", " 5", "5\n", "N/A", "５"]),
        "9999999999999999.995": None,
    },
}


@pytest.mark.parametrize(
    "function", CLEANING_CASES, ids=lambda function: function.__name__
)
def test_cleaning_rules(spark, function):
    cases = CLEANING_CASES[function]
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_type_mapping_ignores_only_case_and_surrounding_spaces(spark):
    def normalize_type(column):
        return cleaning.map_synonyms(column, TYPE_SPELLINGS)

    raw_types = ["IN", " Entrada ", "out", "SALIDA", "otro", "", "\tin", None]
    assert (
        apply_column_function(spark, normalize_type, raw_types)
        == ["entrada"] * 2 + ["salida"] * 2 + [None] * 4
    )


def test_hashes_match_persisted_format(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    hashes = collect_tuples(
        clean(make_raw_df(spark, CUTS[1:2])).select(transaction_id(), row_hash())
    )
    assert hashes[0] == (
        md5("C1|2024-03-01|CDT|renta fija|entrada"),
        md5("100.00|Aporte|acme"),
    )
    assert hashes[2] == (md5("C3|2024-03-04|FIC|~|entrada"), md5("~|~|~"))


def test_hash_collision_risk_flags_nulls_blanks_sentinels_and_delimiters(spark):
    risky_values = [None, "", " ", " \t\n", " ~ ", "a|b"]
    safe_values = ["CDT", " a b ", "ñ"]
    df = table(spark, [(text,) for text in risky_values + safe_values], "fund string")
    assert collect_tuples(df.where(has_hash_collision_risk(["fund", "type"]))) == [
        (text,) for text in risky_values
    ]


def test_cast_to_string_formats_doubles_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    random_doubles = [
        struct.unpack("d", struct.pack("q", rng.getrandbits(62)))[0] for _ in range(300)
    ]
    amounts = [round(rng.uniform(-1e12, 1e12), rng.randrange(5)) for _ in range(300)]
    numbers = [
        12345678.9,
        1e7,
        100.0,
        0.0001,
        -1.5e-9,
        2e23,
        1e300,
        *random_doubles,
        *amounts,
    ]
    actual = apply_column_function(
        spark, lambda column: cast_to_string(column, DoubleType()), numbers, "double"
    )
    assert actual == [f"{Decimal(repr(number)).normalize():f}" for number in numbers]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("double", [(-0.0, "0"), (float("nan"), "NaN"), (float("-inf"), "-Infinity")]),
        ("float", [(0.1, "0.1"), (1.5e10, "15000000000"), (None, None)]),
        (
            "decimal(20,4)",
            [(Decimal("100"), "100"), (Decimal("0"), "0"), (Decimal(".05"), "0.05")],
        ),
        ("decimal(20,10)", [(Decimal("1e-10"), "0.0000000001"), (Decimal("0"), "0")]),
        ("bigint", [(100, "100")]),
        ("date", [(date(5, 1, 2), "0005-01-02")]),
        (
            "timestamp",
            [(datetime(2024, 3, 5, 1, tzinfo=UTC), "2024-03-05 01:00:00.000000")],
        ),
        (
            "timestamp_ntz",
            [(datetime(2024, 3, 10, 2, 30, 0, 120), "2024-03-10 02:30:00.000120")],
        ),
    ],
)
def test_cast_to_string_formats_other_types_and_special_values(spark, kind, cases):
    values, expected = zip(*cases, strict=True)
    data_type = DataType.fromDDL(kind)
    assert apply_column_function(
        spark, lambda column: cast_to_string(column, data_type), values, kind
    ) == list(expected)


def test_date_and_load_month_use_utc(spark):
    midnight = [datetime(2025, 3, 1, tzinfo=UTC)]
    assert apply_column_function(spark, utc_date, midnight, "timestamp") == [
        date(2025, 3, 1)
    ]
    assert apply_column_function(spark, load_month, midnight, "timestamp") == [
        "2025_03"
    ]


@pytest.mark.parametrize(
    ("amounts", "average"),
    [
        (["100"] + ["0"] * 20_000, "0.00"),
        (["0.01", "0.02", None], "0.02"),
        (["-0.01", "-0.02"], "-0.02"),
        (["9999999999999999.99"] * 3, "9999999999999999.99"),
        ([None], None),
    ],
)
def test_average_rounds_half_away_from_zero_without_double_rounding(
    spark, amounts, average
):
    df = table(
        spark, [(text and Decimal(text),) for text in amounts], "amount decimal(18,2)"
    )
    assert df.agg(exact_average(F.col("amount"))).first()[0] == (
        average and Decimal(average)
    )
