from pyspark.sql import functions as F

from streamlens.functions import java_split, non_blank, space_tokens, strict_int, strict_long


def test_java_split_drops_trailing_fields_only(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), ("a\r",), (None,)], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a\r"], None]


def test_space_tokens_follow_single_space_rule(spark):
    lines = ["a b a", " a  B ", "", "  ", "x\ty z", None]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in df.select(space_tokens(F.col("s"))).collect()]
    assert got == [["a", "b", "a"], ["", "a", "", "B"], [""], [], ["x\ty", "z"], None]


def test_strict_integers(spark):
    cases = ["1", "+4", "-0", "007", " 5", "5.0", "2147483648", "-2147483648", "x", "", "1e3",
             "0x1F", "--1", "12 ", "٣", "12\n"]
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    got = [r[0] for r in df.select(strict_int(F.col("s"))).collect()]
    assert got == [1, 4, 0, 7, None, None, None, -2147483648, None, None, None, None, None, None,
                   None, None]
    big = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in big.select(strict_long(F.col("s"))).collect()] == [2**63 - 1, None]


def test_non_blank(spark):
    df = spark.createDataFrame([("",), (" \t",), (" x ",), ("　",)], "s string")
    assert [r[0] for r in df.select(non_blank(F.col("s"))).collect()] == [False, False, True, False]
