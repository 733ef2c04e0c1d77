"""Property tests: directory escaping round-trips."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions.keys import escape_path_value, unescape_path_value

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=1, max_codepoint=0x2FFF), min_size=1, max_size=12),
                min_size=1, max_size=20))
def test_escape_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", unescape_path_value(escape_path_value(F.col("v"))).alias("b"),
                    escape_path_value(F.col("v")).alias("e")).collect()
    for r in out:
        assert r["b"] == r["v"]
        assert "/" not in r["e"] and ":" not in r["e"] and "=" not in r["e"]
