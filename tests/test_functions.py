"""Column expressions: committee-code recoding, number parsing, labels and shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.functions import codes
from podium.functions.expressions import (
    edition_label,
    medal_passes,
    medal_rank,
    medal_word,
    name_key,
    parse_height,
    parse_weight,
    percent_share,
    round_half_up,
    split_label,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_code_map_has_the_published_steps():
    assert len(codes.RECODE_STEPS) == 95
    assert len(codes.CODE_MAP) == 93
    assert codes.CODE_MAP["ROT"] == "" and codes.CODE_MAP["IOA"] == "IOA"
    assert codes.CODE_MAP["GER"] == codes.CODE_MAP["FRG"] == codes.CODE_MAP["GDR"] == "DEU"


def test_exact_recode(spark):
    df = one_column(spark, ["URS", "ROT", "IOA", "USA", "ger", None, "GER-1", "NZL "])
    got = [r[0] for r in df.select(codes.recode_exact("v")).collect()]
    assert got == ["RUS", "", "IOA", "USA", "ger", None, "GER-1", "NZL "]


def test_substring_recode(spark):
    df = one_column(spark, ["GER-1", "ROTA", "URS", None])
    got = [r[0] for r in df.select(codes.recode_substring("v")).collect()]
    assert got == ["DEU-1", "A", "RUS", None]


def test_recode_is_idempotent_and_modes_agree_on_codes(spark):
    pool = sorted(set(codes.CODE_MAP) | set(codes.CODE_MAP.values()) | {"USA", "GBR"})
    df = one_column(spark, pool)
    out = df.select(codes.recode_exact("v").alias("once"),
                    codes.recode_exact(codes.recode_exact("v")).alias("twice"),
                    codes.recode_substring("v").alias("sub")).collect()
    for r, code in zip(out, pool):
        assert r["once"] == r["twice"]
        if len(code) == 3:
            assert r["once"] == r["sub"]


def test_parse_height_and_weight(spark):
    df = one_column(spark, ["180", "180.5", " 175", "NA", None, "72,5", "", "-3.9"])
    got = df.select(parse_height("v").alias("h"), parse_weight("v").alias("w")).collect()
    assert [r["h"] for r in got] == [180, 180, 175, None, None, None, None, -3]
    assert [r["w"] for r in got] == [180.0, 180.5, 175.0, None, None, None, None, -3.9]


def test_strict_parse_fails_on_text(spark):
    df = one_column(spark, ["180", "NA"])
    with pytest.raises(Exception):
        df.select(parse_height("v", strict=True)).collect()


def test_edition_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(2000, "Alpha"), (None, "Beta"), (2004, None)],
                               "year int, city string")
    assert [r[0] for r in df.select(edition_label()).collect()] == ["2000-Alpha", None, None]


def test_split_label_keeps_blanks(spark):
    df = one_column(spark, ["GBR, UK", "X, a, b", None])
    got = df.select(split_label("v", ",", 0), split_label("v", ",", 1)).collect()
    assert [tuple(r) for r in got] == [("GBR", " UK"), ("X", " a"), (None, None)]


def test_medal_filter(spark):
    df = one_column(spark, ["G", "S", "B", "null", None, "NA", "g"])
    anyone = [r[0] for r in df.where(medal_passes("Any", "v")).collect()]
    assert anyone == ["G", "S", "B", "NA", "g"]
    assert [r[0] for r in df.where(medal_passes("G", "v")).collect()] == ["G"]
    with pytest.raises(ValueError):
        medal_passes("gold")


def test_medal_words_and_ranks(spark):
    df = one_column(spark, ["G", "S", "B", "Any", "g", None])
    got = [tuple(r) for r in df.select(medal_word("v"), medal_rank("v")).collect()]
    assert got == [("gold", 1), ("silver", 2), ("bronze", 3), ("Any", None), ("no", None),
                   ("no", None)]


def test_percent_share_divides_first_and_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 137), (0, 0), (5, 2)], "a long, b long")
    got = df.select(round_half_up(percent_share("a", "b")).alias("p"),
                    percent_share("a", "b").alias("raw")).collect()
    assert [r["p"] for r in got] == [14.37, 0.0, 71.43]
    assert got[1]["raw"] == 0.0


def test_name_key(spark):
    df = one_column(spark, ["  Zoë   SMITH ", "zoë smith", "Zoe Smith", "A\tB"])
    assert [r[0] for r in df.select(name_key("v")).collect()] == [
        "zoë smith", "zoë smith", "zoe smith", "a b"]


def test_no_python_udf_in_expressions(spark):
    df = one_column(spark, ["URS"]).select(codes.recode_exact("v"), parse_height(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
