"""Rules of the secret scan on long and on random texts. All tokens are made up for the tests."""

import random
import re
import time

import pytest

from shelfwise.llm.secret_scan import RULES, trigram_query

JWT = next(rule for rule in RULES if rule.kind == "jwt")


def test_web_tokens_equal_a_plain_search():
    chance = random.Random(3)
    plain = re.compile(rb"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
    found = 0
    for _ in range(3000):
        text = b"".join(chance.choices([b"eyJ", b"a", b"-", b".", b" ", b"abcdefghij", b"0123456789."], [4, 2, 1, 1, 1, 6, 6], k=14))
        spans = [m.span("secret") for m in re.finditer(JWT.pattern, text)]
        assert spans == [m.span() for m in plain.finditer(text)]
        found += len(spans)
    assert found > 100
    assert [frozenset([b"eyj"])] in trigram_query(JWT.pattern)


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_rules_take_time_in_proportion_to_the_text(rule):
    for part in (b"eyJ", b"eyJ-", b"eyJaaaaaaaaaaa.", b"ghp_", b"xoxb-", b"AKIA", b"a" * 31 + b"g", b"token", b"-----BEGIN ", b"ab://c:", b"token= "):
        start = time.process_time()
        list(re.finditer(rule.pattern, part * (300_000 // len(part))))
        assert time.process_time() - start < 2, part
