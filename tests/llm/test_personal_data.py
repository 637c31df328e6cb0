"""Patterns of personal data against their plain regular expressions, and on texts that are hard to read."""

import random
import re
import time

from starload.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(2)
    # Made-up addresses between signs that may or may not belong to them.
    parts = ["a.b", "@", "@c.d", "x@y.z", ".", " ", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "@@", "-", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        want = [(*m.span(), "email") for m in EMAIL.finditer(text)] + [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert sorted(s for s in pii.patterns(text) if s[2] in ("email", "ip")) == sorted(want)


def test_long_runs_of_zeros_and_many_signs():
    assert pii.patterns("0" * 5000 + ".0.0.0") == [(0, 5006, "ip")]
    start = time.process_time()
    assert pii.patterns("@a.b " * 200_000) == []
    assert time.process_time() - start < 5
