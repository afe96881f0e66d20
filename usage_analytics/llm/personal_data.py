"""Personal data in texts: fixed formats, plus candidates judged by boosted trees.

Four formats (email, ip, card, phone) are always reported. Beyond them, generators with
high recall propose spans that may overlap: obfuscated addresses, numbers written like
phone, card or social security numbers, and long random tokens. Boosted trees score each
candidate by its format and by the words before it; a kind's threshold is the lowest score
that kept its precision on examples not used for fitting. Of overlapping accepted spans the
surest stays, and none replaces or overlaps a fixed-format span.

The trees learn from examples that ``examples`` writes itself, a fixed number of them, so
no labelled personal data is needed.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm import boosting
from usage_analytics.llm.shared import text_of

Span = tuple[int, int, str]
FIXED = ("email", "ip", "card", "phone")
LEARNT = ("address", "number", "secret")
KINDS = FIXED + LEARNT

# Each pattern takes a whole run at once, so that a run which does not match is not tried again from inside.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

ADDRESS = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?(?:\(at\)|\[at\]| at |@) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]++)+")
NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+")
#: The name in an unbroken 'name=value'.
NAME = re.compile(r"[A-Za-z0-9_-]{1,40}+=(?=[^=])")
#: Words whose presence shortly before a candidate speaks for personal data.
CUES = [
    re.compile(p, re.IGNORECASE)
    for p in (r"mail|contact|write|reach|adres", r"phone|tel|call|mobile|fax|cell|ssn|social|card|iban|account", r"token|key|secret|passw|auth|credential")
]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping spans of each fixed format, by start and then in the order of FIXED."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    if any(map(text.__contains__, "0123456789")):
        small = lambda part: len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
        found += [(*m.span(), "ip") for m in IP.finditer(text) if m[4] and all(map(small, m.groups()))]
        cards = ((m.span(), _digits(m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 14)
        found += [(*span, "card") for span, digits in cards if 14 <= len(digits) <= 19 and luhn(digits)]
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data; they may overlap."""
    found = []
    if "@" in text or " at " in text or "at)" in text or "at]" in text:
        found += [(*m.span(), "address") for m in ADDRESS.finditer(text)]
    if any(map(text.__contains__, "0123456789")):
        found += [(*m.span(), "number") for m in NUMBER.finditer(text)]
        found += [(*m.span(), "secret") for m in SECRET.finditer(text) if re.search("[0-9]", m[0])]
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and context features of a candidate."""
    start, end, kind = span
    body = text[start:end]
    name = NAME.match(body)
    lead = start + (name.end() if name else 0)
    before = text[max(0, lead - 30) : lead]
    digits = _digits(body)
    groups = [len(g) for g in re.findall("[0-9]+", body)]
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(body, body[1:], strict=False))
    return [
        LEARNT.index(kind), len(body), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        float(groups in ([3, 3, 4], [3, 2, 4], [4, 4, 4, 4], [3, 4])), float(len(digits) >= 13 and luhn(digits)),
        len(set(body)) / len(body), switches / len(body), float(bool(re.fullmatch("[0-9a-f]+|[0-9A-F]+", body))),
        float(body.count(".")), float(" at " in body), float(bool(re.search(r"[(\[]at[)\]]|@", body))), float("dot" in body),
        *(float(bool(cue.search(before))) for cue in CUES), float(before[-1:] in "\"'=:"),
    ]


def examples(count: int = 3000, seed: int = 11) -> list[tuple[str, Span, bool]]:
    """Written texts with one candidate each, and whether it is personal data. All of them are invented."""
    draw, out = random.Random(seed), []
    word = lambda: "".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8)))
    number = lambda *sizes: ["".join(draw.choices("0123456789", k=k)) for k in sizes]
    token = lambda letters, least, most: "".join(draw.choices(letters, k=draw.randint(least, most)))
    hexa, mixed = "0123456789abcdef", "ABCDEFGHabcdefghijkxyz0123456789"
    while len(out) < count:
        host = f"{word()}{draw.choice([' dot ', '(dot)', '[dot]', '.'])}{draw.choice(['com', 'org', 'net'])}"
        forms = [
            (True, ["contact ", "mail ", "write to ", ""], f"{word()}{draw.choice([' (at) ', '[at]', '(at)', '@'])}{host}"),
            (True, ["email: ", "mail me: "], f"{word()} at {word()} dot com"),
            (False, ["", f"{word()} "], f"{word()} at {word()}.{word()}"),
            (False, ["we met "], f"{word()} at {word()}. {word()}"),
            (True, ["call ", "phone: ", "tel ", "mobile "], draw.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}"]).format(*number(3, 3, 4))),
            (True, ["ssn ", "social security "], "{}-{}-{}".format(*number(3, 2, 4))),
            (False, ["", "in ", "total ", "from "], draw.choice(["{}-{}-{}", "{}.{}.{}"]).format(*number(4, 2, 2))),
            (False, ["", "order ", "number ", "size ", "page "], token("0123456789", 7, 19)),
            (False, ["", f"{word()} "], " ".join(number(*[draw.randint(1, 4) for _ in range(5)]))),
            (True, ['token = "', "api_key=", "secret: ", "password: "], token(draw.choice([hexa, mixed]), 24, 48)),
            (True, ['session_token = "', "token: ", "secret: ", "SESSION_TOKEN="], token(f"{mixed}+/", 201, 1200)),
            # Without a cue, random runs of medium length are taken for keys and longer ones for embedded files.
            (True, ["", f"{word()} "], token(f"{mixed}+/", 50, 200)),
            (False, ["commit ", "sha ", "", "file "], token(hexa, 32, 40)),
            (False, ["", "image ", "data:image/png;base64,", "font: ", "image="], token(f"{mixed}+/", 201, 1200)),
            (False, ["", "see ", "path "], "/".join([word(), *number(2), *(word() for _ in range(draw.randint(40, 160)))])),
            (False, ["", "see "], "-".join([word(), *number(2), word(), word(), word(), word()])),
        ]
        label, leads, body = draw.choice(forms)
        text = f"{word()} {word()} {draw.choice(leads)}{body} {word()}"
        out += [(text, span, label) for span in candidates(text)[:1]]
    return out[:count]


@dataclass(frozen=True)
class Judge:
    """Fitted trees with the threshold of each learnt kind."""

    trees: boosting.Trees
    thresholds: dict[str, float]


def fit_judge(precision: float = 0.98, count: int = 3000) -> Judge:
    """Fit on three quarters of the written examples, and set the thresholds on the rest."""
    written = examples(count)
    rows = np.array([describe(text, span) for text, span, _ in written], dtype=float)
    labels = np.array([label for *_, label in written], dtype=float)
    cut = len(rows) * 3 // 4
    trees = boosting.fit(rows[:cut], labels[:cut])
    margins, thresholds = trees.margin(rows[cut:]), {}
    for number, kind in enumerate(LEARNT):
        own = rows[cut:, 0] == number
        order = np.argsort(-margins[own])
        ranked, right = margins[own][order], np.cumsum(labels[cut:][own][order])
        good = np.flatnonzero((right / np.arange(1, len(ranked) + 1) >= precision) & np.append(ranked[:-1] > ranked[1:], True))
        thresholds[kind] = max(0.0, float(ranked[good[-1]])) if len(good) else float("inf")
    return Judge(trees, thresholds)


def all_spans(text: str, judge: Judge) -> tuple[list[Span], list[Span]]:
    """The fixed-format spans, and those together with the accepted candidates."""
    fixed, proposed = fixed_spans(text), candidates(text)
    if not proposed:
        return fixed, fixed
    margins = judge.trees.margin(np.array([describe(text, span) for span in proposed], dtype=float))
    sure = sorted((-m, span) for m, span in zip(margins.tolist(), proposed, strict=True) if m >= judge.thresholds[span[2]])
    # Stretches that are taken, apart from each other, so only the two neighbours of a span can overlap it.
    taken: list[tuple[int, int]] = []
    for start, end, _ in fixed:
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    accepted = []
    for _, (start, end, kind) in sure:
        place = bisect.bisect(taken, (start, end))
        if (not place or taken[place - 1][1] <= start) and (place == len(taken) or end <= taken[place][0]):
            taken.insert(place, (start, end))
            accepted.append((start, end, kind))
    return fixed, sorted(fixed + accepted, key=lambda s: (s[0], KINDS.index(s[2])))


def _finder(judge: Judge) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                fixed, spans = all_spans(text, judge)
                kinds = [kind for *_, kind in fixed]
                rows.append((*map(kinds.count, FIXED), hashlib.sha256(listed(fixed).encode()).hexdigest(), listed(spans), len(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in FIXED), "base_sha256", "spans", "n_spans"])

    return find


def find_personal_data(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Personal data in every text of ``docs``.

    Returns doc_id, the number of spans of each fixed format (n_email, n_ip, n_card, n_phone),
    base_sha256 (digest of those spans as 'kind:start:end', comma-joined), spans (these and
    the learnt ones) and n_spans (how many those are). Offsets count code points, ends are exclusive. Null texts count as
    empty; repeated rows repeat their result; other columns are ignored.
    """
    counts = ", ".join(f"n_{k} bigint" for k in FIXED)
    find = F.pandas_udf(_finder(judge or fit_judge()), f"{counts}, base_sha256 string, spans string, n_spans bigint")
    return docs.select("doc_id", find(text_of()).alias("found")).select("doc_id", "found.*")


def redact(text: str, judge: Judge) -> str:
    """``text`` with every span replaced by its kind in brackets."""
    parts, at = [], 0
    for start, end, kind in all_spans(text, judge)[1]:
        if end > at:
            parts += [text[at : max(at, start)], f"[{kind}]"]
            at = end
    return "".join([*parts, text[at:]])
