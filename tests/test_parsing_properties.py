"""Field parsers agree with a plain-Python statement of the landed-file rules on generated text."""

from datetime import datetime
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_amount, parse_bigint, parse_int, parse_timestamp

ASCII_SPACE = " \t\n\r\f\v"
DIGITS = "0123456789"


def ref_integer(text, bits):
    if text is None:
        return None
    core = text.strip(ASCII_SPACE)
    body = core[1:] if core[:1] in "+-" else core
    if not body or any(c not in DIGITS for c in body):
        return None
    value = int(core)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def ref_amount(text):
    if text is None:
        return None
    core = text.strip(ASCII_SPACE)
    body = core[1:] if core.startswith("-") else core
    whole, dot, frac = body.partition(".")
    if not whole or any(c not in DIGITS for c in whole + frac) or len(frac) > 2:
        return None
    value = Decimal(core)
    return value if abs(value) < Decimal(10) ** 8 else None


def ref_timestamp(text):
    if text is None or any(c not in DIGITS + "-: " for c in text):
        return None
    date_part, _, time_part = text.partition(" ")
    year = date_part.split("-")[0]
    parts = date_part.split("-") + time_part.split(":")
    if len(year) != 4 or len(parts) != 6 or any(
        not p or len(p) > (4 if i == 0 else 2) or any(c not in DIGITS for c in p) for i, p in enumerate(parts)
    ):
        return None
    try:
        return datetime(*[int(p) for p in parts])
    except ValueError:
        return None


number_text = st.text(alphabet=DIGITS + "+-. _xe\t٢", max_size=14)
stamp_text = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
        st.sampled_from(["2024", "024", "20241"]),
        st.sampled_from(["1", "01", "2", "02", "12", "13", "00"]),
        st.sampled_from(["1", "05", "29", "30", "31", "32"]),
        st.sampled_from(["0", "7", "23", "24"]),
        st.sampled_from(["0", "04", "59", "60"]),
        st.sampled_from(["5", "05", "59", "60"]),
        st.sampled_from([" ", "T", "  "]),
    ),
    # Free text after a plausible year; years below 1000 are outside what landed files carry.
    st.builds(lambda rest: "2024" + rest, st.text(alphabet=DIGITS + "-: T", max_size=16)),
)


@settings(max_examples=3, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.one_of(st.none(), number_text), min_size=300, max_size=300))
def test_number_parsers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_bigint("t").alias("b"), parse_int("t").alias("i"), parse_amount("t").alias("a")
    )
    for row in df.collect():
        assert row.b == ref_integer(row.t, 64), row.t
        assert row.i == ref_integer(row.t, 32), row.t
        assert row.a == ref_amount(row.t), row.t


@settings(max_examples=3, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.one_of(st.none(), stamp_text), min_size=300, max_size=300))
def test_timestamp_parser_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp("t").alias("ts"))
    for row in df.collect():
        assert row.ts == ref_timestamp(row.t), row.t


def test_leap_day_and_edges(spark):
    df = spark.createDataFrame([("2024-02-29 00:00:00",), ("2023-02-29 00:00:00",), ("2024-12-31 23:59:59",)], "t string")
    got = [r.ts for r in df.select(parse_timestamp("t").alias("ts")).collect()]
    assert got == [datetime(2024, 2, 29), None, datetime(2024, 12, 31, 23, 59, 59)]
    assert df.sparkSession.range(1).select(parse_amount(F.lit("99999999.99")).alias("a")).first().a == Decimal("99999999.99")
