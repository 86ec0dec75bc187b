"""Generated inputs checked against small pure-Python versions of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.payload import json_int, parse_object
from rivulet.functions.text import tokens


def split_drop_trailing(s):
    if s is None:
        return []
    if s == "":
        return [""]
    t = s.rstrip(" ")
    return [] if t == "" else t.split(" ")


def split_keep(s):
    return [] if s is None else s.split(" ")


texts = st.lists(st.one_of(st.none(), st.text(alphabet=" ab\t", max_size=8)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokens_match_python(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, s string")
    got = {r.i: (r.d or [], r.k or []) for r in df.select("i", tokens("s").alias("d"), tokens("s", "keep").alias("k")).collect()}
    for i, s in enumerate(batch):
        assert got[i] == (split_drop_trailing(s), split_keep(s)), s


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def user_id_rule(payload):
    """The integer rule, on Python's strict JSON reader."""
    try:
        obj = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict) or "userId" not in obj:
        return None
    v = obj["userId"]
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        n = int(v)
    elif isinstance(v, str) and v.lstrip("+-").isdigit() and v.lstrip("+-").isascii() and len(v) - len(v.lstrip("+-")) <= 1:
        n = int(v)
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


values = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(min_value=-3e9, max_value=3e9, allow_nan=False),
    st.booleans(),
    st.none(),
    st.text(alphabet="0123456789+-. a", max_size=6),
    st.lists(st.integers(), max_size=2),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, st.booleans(), st.sampled_from(["", " ", "x", "]"])), min_size=1, max_size=40))
def test_json_int_matches_python(spark, cases):
    payloads = []
    for v, present, tail in cases:
        obj = {"userId": v, "k": 1} if present else {"other": v}
        payloads.append(json.dumps(obj) + tail)
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    got = {r.i: r.u for r in df.select("i", json_int(parse_object(F.col("p")), "$.userId").alias("u")).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == user_id_rule(p), p
