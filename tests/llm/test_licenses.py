"""Licence scan against a word-by-word search."""

import random
import re

import pytest

from usage_analytics.llm import licenses
from usage_analytics.llm.license_rules import rules


def by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    places = sorted((i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases(spark):
    draw = random.Random(4)
    parts = ["MIT", "License", "license", "apache", "general public license", "mit license", "é", "x1", "GPL"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(parts, k=draw.randint(1, 15))) for _ in range(400)]
    texts += [None, "", "...", "mit-license", "MIT License", "a " * 30_000 + "MIT license"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string, labels string")).collect()
    for row, text in zip(found, texts, strict=True):
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == by_hand(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
        ("licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
        ("see https://creativecommons.org/licenses/by-sa/4.0/ and the zlib license", "cc-by-sa,zlib"),
        ("GNU Lesser General Public Licence version 2.1 text", "lgpl-2.1"),
        ("released under a licence of our own", "unspecified"),
        ("Photo: Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"),
        ("GNU GFDL", "gfdl"),
        ("released under the FreeBSD License", "bsd-2-clause"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and", "mit"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
        ("Apache License Version 2.0, January 2004", "apache,apache-2.0"),
        ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "gpl,gpl-3.0"),
        ("GPL licensed under the MIT license", "gpl,mit"),
        ("nothing to see", ""),
    ],
)
def test_rules(spark, text, labels):
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row.labels == labels


def test_containment_on_random_texts(spark):
    """A plain version of the rule: nothing stays that the same or a better rank contains."""
    draw = random.Random(8)
    parts = ["gpl", "licensed", "under", "the", "mit", "license", "apache", "version", "2", "0", "gnu", "general public", "bsd", "style", "released", "lesser"]
    texts = [" ".join(draw.choices(parts, k=25)) for _ in range(300)]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in found:
        words, hits = f" {texts[row.doc_id]} ", []
        for rule in rules():
            starts = [m.start() for m in re.finditer(rf"(?<= )(?={rule.pattern} )", words)]
            for start, following in zip(starts, [*starts[1:], len(words)]):
                # A match that holds the start of another one, as with an optional first word, leaves it to that one.
                whole = re.match(f"{rule.pattern}(?= )", words[start:following])
                hits += [(start, -start - len(whole[0]), rule.rank, rule.label)] if whole else []
        inside = lambda a, b: b[0] <= a[0] and b[1] <= a[1] and b[2] <= a[2] and (b[:3] != a[:3] or b[3] < a[3])
        assert {tuple(d)[:4] for d in row.detections} == {a for a in hits if not any(inside(a, b) for b in hits)}


def spelled(pattern):
    """Every text that a rule's pattern matches."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|([^()])(\?)", pattern)
    if not part:
        return {pattern}
    listed = re.sub("(.)-(.)", lambda m: "".join(map(chr, range(ord(m[1]), ord(m[2]) + 1))), part[3] or part[5] or "")
    choices = part[1].split("|") if part[1] is not None else list(listed)
    choices += [""] * bool(part[2] or part[4] or part[6])
    return {text for choice in choices for text in spelled(pattern[: part.start()] + choice + pattern[part.end() :])}


#: Names, tags and addresses with nothing around them; statements of a licence hold its name.
ALONE = sorted({(text, rule.label) for rule in rules() if rule.rank != 3 for text in spelled(rule.pattern)})


def test_every_match_has_a_hint():
    assert all(re.fullmatch("[a-z0-9 ]+", text) for text, _ in ALONE)
    assert [text for text, _ in ALONE if not any(hint in f" {text} " for hint in licenses.HINTS)] == []


def test_every_name_tag_and_address_alone(spark):
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(ALONE)], "doc_id bigint, text string")).collect()
    assert len(found) == len(ALONE)
    assert [ALONE[row.doc_id] for row in found if ALONE[row.doc_id][1] not in row.labels.split(",")] == []


def test_every_pattern_compiles_and_empty_table(spark):
    assert len(rules()) > 200
    for rule in rules():
        re.compile(rule.pattern)
    assert licenses.scan(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
