"""Pattern matches against direct regular expressions; labels spread between distant mentions.

All addresses and numbers here are made up for the test.
"""

import hashlib
import random
import re
import time

from airstar.llm import personal_data as pd

CARD = "4111 1111 1111 1111"


def _expected(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((0, m.start(), m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        double = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0:
            found.append((2, m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return ",".join(f"{pd.KINDS[k]}:{s}:{e}" for k, s, e in sorted(found))


def test_pattern_matches_equal_plain_regular_expressions(spark):
    random.seed(5)
    parts = ["ann@mail.example.com", "@", "a.b", "x@y", ".com", "10.0.0.1", "300.1.1.1", ".7", "1.2.3.4.5.6.7.8", CARD,
             "4111-1111", "-", " ", " ", "+1 (202) 555-0143", "+", "12", "é", "\n", "0", "word", "٣", "%_", "a@b.c_d@e.f"]
    texts = [None, "", "9" * 20_000, "a" * 50_000 + "@", "日本 +44 20 7946 0958"]
    texts += ["".join(random.choices(parts, k=random.randrange(14))) for _ in range(500)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_ip string")
    for row in pd.find_personal_data(df).collect():
        want = _expected(texts[row.doc_id] or "") if row.doc_id != 2 else ""
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[row.doc_id]
        kinds = [s.split(":")[0] for s in want.split(",")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in pd.KINDS]
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


def test_a_distant_repetition_takes_the_same_label():
    random.seed(3)

    def number():
        return f"{random.randrange(200, 999)}-{random.randrange(200, 999)}-{random.randrange(1000, 9999)}"

    texts = []
    for _ in range(300):
        n = number()
        texts.append(f"call +1 {n} today or build {random.randrange(10**6)} from {random.randrange(1990, 2030)} "
                     + "so on " * 9 + f"again {n} " * random.randrange(2))
    weights = pd.fit(texts)
    text = "you can reach me at +1 202-555-0143 " + "and so on " * 30 + "again 202-555-0143 since 2019"
    (base, spans), = pd.scan_texts([text], weights)
    at = text.rindex("202-555-0143")
    assert ("phone", at, at + 12) in spans and ("phone", at, at + 12) not in base
    assert len(spans) == 2


def test_empty_table(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_leading_zeros_and_long_words_without_spaces():
    weights = pd.fit([])
    texts = ["0" * 5000 + "1.1.1.1", "000.0.00.0255 0256.1.1.1", "中" * 1_000_000 + " 1", "a" * 500_000 + "7 " + "b" * 500_000]
    began = time.monotonic()
    spans = [pd.scan_texts([text], weights)[0][0] for text in texts]
    assert time.monotonic() - began < 10
    assert spans == [[("ip", 0, 5007)], [("ip", 0, 13)], [], []]
