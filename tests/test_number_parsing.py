"""Brute-force check of the salary number rule against a plain Python
implementation, on generated strings."""

import math
import random
import re

from tilth.functions.numbers import is_number_text, parse_grouped_number

RULE = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", re.ASCII)


def expected(text):
    t = text.replace(",", "")
    return float(t) if RULE.fullmatch(t) else None


def _strings(n, seed=11):
    rng = random.Random(seed)
    alphabet = list("0123456789") * 3 + list(",.,.+-eE  \t_xf") + ["١", "n/a", "nan", "inf", "$"]
    out = ["", " ", "7,500", "1,2,3", "-1,234.50", "1e5", " 42 ", "12f", "1_000", "nan", "inf", "16,777,217", ".5", "5.", "+.5e-3", "1e", "e5", "--1", "1.2.3"]
    while len(out) < n:
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))))
    return out


def test_number_rule_matches_plain_python(spark):
    texts = _strings(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", is_number_text("s").alias("ok"), parse_grouped_number("s").alias("v")).collect()
    for r in rows:
        want = expected(texts[r.i])
        assert r.ok == (want is not None), texts[r.i]
        if want is None:
            assert r.v is None, texts[r.i]
        else:
            assert r.v == want or (math.isinf(want) and math.isinf(r.v)), (texts[r.i], r.v, want)
