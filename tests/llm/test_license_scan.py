"""Licence statements in texts made up for the tests."""

import random
import re

import regex

from turnstile.llm.license_rules import LICENCES, MARKERS, rules
from turnstile.llm.license_scan import scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in scan_licenses(rows).collect()}


def by_hand(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for p, label in BASE.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_match_a_count_by_hand(spark):
    rng = random.Random(1)
    parts = ["mit", "License", "MIT", "apache", "general", "public", "LICENSE", "\n", "--", "é", "2.0", "licensed", "İ", "x"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ... ", "MIT-License!mit license", "mit license " * 3000, "no word of it"]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_rules_resolve_overlaps(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": [("apache-2.0", 0, 8)],
        "the GNU Lesser General Public License v3": [("lgpl-3.0", 1, 7)],
        "SPDX-License-Identifier: BSD-3-Clause": [("bsd-3-clause", 0, 6)],
        "see www.gnu.org/licenses/gpl-3.0 or the MIT License": [("gpl-3.0", 1, 8), ("mit", 10, 12)],
        "mit der Lizenz": [],
    }
    got = scan(spark, list(texts))
    assert [[(d.label, d.start, d.end) for d in got[i].licenses] for i in range(len(texts))] == list(texts.values())


def test_everyday_notices(spark):
    texts = {
        "This program is released under the GPL.": "gpl",
        "Licensed under MIT.": "mit",
        "Licensed under the Apache-2.0 terms": "apache-2.0",
        "This work is licensed under CC BY-SA 4.0.": "cc-by-sa",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) AND ISC": "bsd-3-clause,gpl-2.0,isc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided": "bsd",
        "name: x\nlicense: MIT": "mit",
        "Open Source License mit vielen Rechten": "",
        "License terms were published by MIT or ruby users": "",
    }
    got = scan(spark, list(texts))
    assert {text: got[i].labels for i, text in enumerate(texts)} == texts


def test_overlaps_are_settled_as_in_plain_python(spark):
    """Matches of all rules, found and settled one by one."""
    patterns = [(r, regex.compile(f" (?:{r.pattern})(?= )")) for r in rules()]
    rng = random.Random(2)
    parts = ["Licensed under the", "GPL", "version 2", "or later", "Apache License", "2.0", "GNU Lesser General Public License", "MIT", "License", "BSD-3-Clause",
             "SPDX-License-Identifier:", "OR", "www.gnu.org/licenses/gpl-3.0", "Creative Commons Attribution", "NonCommercial", "4.0", "and some words"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(2, 14))) for _ in range(150)]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = " " + " ".join(WORD.findall(text.lower())) + " "
        spans = sorted((words[:m.start()].count(" "), -words[:m.end()].count(" "), r.priority, r.label)
                       for r, pattern in patterns if r.keyword in words for m in pattern.finditer(words))
        kept = []
        for span in spans:
            if not kept or span[0] >= -kept[-1][1]:
                kept.append(span)
            elif span[1] < kept[-1][1] and span[2] < kept[-1][2]:
                kept[-1] = span
        assert [(d.label, d.start, d.end) for d in got[i].licenses] == [(label, start, -back) for start, back, _, label in kept], text


def test_every_rule_needs_its_keyword_and_a_marker():
    assert len(rules()) > 250
    for rule in rules():
        assert regex.compile(rule.pattern)
        assert rule.keyword in re.sub(r"\[sc\]", "s", rule.pattern) or rule.keyword == "license"
        plain = rule.pattern.replace("[sc]", "s")
        assert any(m in plain for m in MARKERS), rule


def forms(pattern):
    """All texts that a pattern of groups, choices, optional parts and letter sets matches."""
    inner = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|(\w| )\?", pattern)
    if not inner:
        return {pattern}
    group, maybe, letters, maybe_letter, letter = inner.groups()
    if letters:
        letters = "1234" if letters == "1-4" else letters
    if group is not None and re.search(r"[\[?]", group):
        choices = set().union(*(forms(x) for x in group.split("|")))
    else:
        choices = set(group.split("|")) if group is not None else set(letters or letter)
    choices |= {""} if maybe or maybe_letter or letter else set()
    return set().union(*(forms(pattern[:inner.start()] + x + pattern[inner.end():]) for x in choices))


def test_every_form_of_a_name_is_found_in_a_text_of_its_own(spark):
    names = [(label, keyword, form) for label, keyword, name, *_ in LICENCES for form in sorted(forms(name))]
    assert not [x for x in names if x[1] not in x[2]]
    texts = [form for _, _, form in names if len(form.split()) <= 4]
    got = scan(spark, texts)
    assert not [text for i, text in enumerate(texts) if not got[i].labels]
    others = {"Expat License": "mit", "X11 License": "mit", "PSF License": "psf-2.0", "Internet Systems Consortium License": "isc"}
    got = scan(spark, list(others))
    assert [got[i].labels for i in range(len(others))] == list(others.values())


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string, labels string")).count() == 0
