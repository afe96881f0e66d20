"""Fixed formats against plain patterns, and the learnt candidates on invented examples. All personal data here is made up."""

import hashlib
import random
import time
import re

import pytest

from usage_analytics.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """The formats as they are stated, tried one after the other."""
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {
            "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15,
        }[kind]

    spans = [(m.start(), m.end(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if fits(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_fixed_formats():
    draw = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.z", ".", "1", "12", "300", "+", "+1", "(", ")", " ", "-", "é", "4111 1111 1111 1111", "10.0.0.1", "_", "555-0100", "+1 (203) 555-0100"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert pii.fixed_spans(text) == plainly(text), text


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


@pytest.fixture(scope="module")
def judge():
    return pii.fit_judge()


def test_learnt_candidates(judge):
    fresh = pii.examples(1000, seed=99)
    accepted = [(label, any(kind in pii.LEARNT for *_, kind in pii.all_spans(text, judge)[1])) for text, _, label in fresh if not pii.fixed_spans(text)]
    right = sum(label for label, found in accepted if found)
    assert right / sum(found for _, found in accepted) > 0.95
    assert right / sum(label for label, _ in accepted) > 0.8


def test_redaction(judge):
    assert pii.redact("mail me: anna@mail.example now", judge) == "mail me: [email] now"


@pytest.mark.parametrize("size", [60, 199, 400, 900, 100_000])
@pytest.mark.parametrize("lead", ["token: ", "SESSION_TOKEN="])
def test_tokens_of_any_length(judge, lead, size):
    # The tokens are random letters, made up for the test.
    token = "".join(random.Random(size).choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789+/", k=size))
    redacted = pii.redact(f"some words {lead}{token} more", judge)
    assert token not in redacted and redacted.endswith("[secret] more")
    if size > 200:
        image = f"see data:image/png;base64,{token} more"
        assert pii.redact(image, judge) == image


def test_long_names_are_redacted_whole(judge):
    name = "averylongname" * 9
    assert pii.redact(f"mail {name} (at) host (dot) example now", judge) == "mail [address] now"


def test_many_numbers_in_one_text(judge):
    """A made-up directory page; its time must not grow with the square of its numbers."""
    draw = random.Random(5)
    text = "\n".join(f"phone: ({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}" for _ in range(100_000))
    began = time.process_time()
    spans = pii.all_spans(text, judge)[1]
    assert time.process_time() - began < 60
    assert len(spans) >= 99_000
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_whole_table(spark, judge):
    long = "word " * 50_000 + "a@b.example"
    rows = [(1, None, 0), (2, "", 0), (3, "ab +1 (203) 555-0100, a@b.example", 0), (3, "ab", 0), (4, long, 0), (None, "1.2.3.4", 0)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans int"), judge).collect()
    assert len(found) == len(rows)
    for row, (i, text, _) in zip(found, rows, strict=True):
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in plainly(text or ""))
        assert (row.doc_id, row.base_sha256) == (i, hashlib.sha256(listed.encode()).hexdigest())
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert (found[2].n_email, found[2].n_phone, found[2].n_card) == (1, 1, 0)
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id bigint, text string"), judge).count() == 0
