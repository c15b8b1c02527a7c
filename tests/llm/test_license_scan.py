"""Notices found against exact containment of every stretch of text."""

import random

from salesmart.llm.license_scan import NOTICES, find_licenses


def test_notices_in_prose(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["the", "license", "under", "of", "public", "work", "terms"]) for _ in range(n))
    rows, planted = [], set()
    for i in range(400):
        name, text = NOTICES[i % len(NOTICES)]
        words = text.upper().split() if i % 2 else text.split()
        if len(words) > 25 and i % 3 == 0:
            words[12] = "changed"  # five of its shingles are lost, which leaves 80 percent or more
        text = " ".join(words) if i % 5 else ""
        rows.append((i, f"{prose(rng.randint(0, 90))} {text} {prose(rng.randint(0, 90))}", 1))
        if text:
            planted.add((i, name))
    rows += [(1000, None, 1), (1001, "", 1), (None, NOTICES[0][1], 1), (1002, "Released under the MIT", 1),
             (1003, (prose(50) + " ") * 4000 + NOTICES[2][1], 1), (1004, "Released under", 1), (1005, "the MIT License", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    found = find_licenses(docs.coalesce(2)).collect()
    assert {(r.doc_id, r.license) for r in found} == planted | {(None, "MIT"), (1003, "Apache-2.0")}
    assert len(found) == len(planted) + 2
    assert all(0.8 <= r.containment <= 1 and r.end - r.start >= 5 for r in found)
    assert find_licenses(docs.limit(0)).collect() == []


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
           "any later version.")
    texts = {
        "GPL-2.0": gnu.format("General", "2"),
        "GPL-3.0": gnu.format("General", "3"),
        "LGPL-2.1": gnu.format("Lesser General", "2.1"),
        "LGPL-3.0": gnu.format("Lesser General", "3"),
        "AGPL-3.0": gnu.format("Affero General", "3"),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "Licensed under CC0 1.0.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows = [*texts.items(), ("both", f"{texts['GPL-2.0']} {texts['AGPL-3.0']}"), ("twice", f"{texts['CC0-1.0']} " * 2)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    expected = [*((name, name) for name in texts), ("both", "GPL-2.0"), ("both", "AGPL-3.0"), *[("twice", "CC0-1.0")] * 2]
    assert sorted((r.doc_id, r.license) for r in found) == sorted(expected)
