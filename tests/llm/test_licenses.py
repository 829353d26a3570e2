import pytest

from marquee.llm import licenses
from marquee.llm.licenses import TEMPLATES, TemplateIndex, bigrams, scan_licenses, scan_text, templates_from


def slow_dice(a, b):
    a, b = bigrams(a), bigrams(b)
    return 2 * len(a & b) / (len(a) + len(b))


def test_bounds_lose_no_template():
    index = TemplateIndex(TEMPLATES, 0.7)
    for variants in TEMPLATES.values():
        for text in variants:
            for cut in (text, text[: len(text) * 3 // 4], "Now " + text + " and more words here"):
                scores = {k: max(slow_dice(cut, t) for t in v) for k, v in TEMPLATES.items()}
                top = max(scores.values())
                found = index.best(bigrams(cut))
                assert found == ((min(k for k, s in scores.items() if s == top), top) if top >= 0.7 else None)


def test_finds_files_paragraphs_and_lines():
    index = TemplateIndex(TEMPLATES, 0.9)
    mit = TEMPLATES["MIT"][2]
    assert scan_text(mit.upper().replace(" ", "\n "), index)[0][:3] == ("MIT", 1.0, "document")
    found = scan_text("Some prose.\n\n" + mit.replace(" the ", "\nthe ") + "\n\nlicensed under *CC BY-NC 4.0*", index)
    assert [f[:3] for f in found] == [("CC-BY-NC-4.0", 1.0, "paragraph"), ("MIT", 1.0, "paragraph")]
    assert scan_text("The license of a driver is not a software license.", index) == []


def test_finds_notices_among_other_words():
    index = TemplateIndex(TEMPLATES, 0.9)
    for text, license_id in [
            ("This project is licensed under the MIT License.", "MIT"), ("Distributed under the MIT License.", "MIT"),
            ("Released under the Apache License, Version 2.0.", "Apache-2.0"), ("// SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
            ("Our code, which we like, is\nreleased under the\n\nGNU GPL v3 or later, as you wish.", "GPL-3.0"),
            ("All of it is available under CC BY-NC 4.0 from today on.", "CC-BY-NC-4.0")]:
        assert [f[:2] for f in scan_text(text, index)] == [(license_id, 1.0)]
    header = TEMPLATES["Apache-2.0"][1]
    for stop in (" You may", " Unless", " See the"):
        header = header.replace(stop, "\n\n" + stop.strip())
    text = "import os and more words\n" + header + "\nclass A: more words " * 30
    assert [f[:2] for f in scan_text(text, index)] == [("Apache-2.0", 1.0)]
    for license_id in ("GPL-2.0", "GPL-3.0"):
        found = scan_text("Words before. " + TEMPLATES[license_id][1].replace(", ", ",\n") + " Words after.", index)
        assert [(f[0], f[1], f[2]) for f in found] == [(license_id, 1.0, "passage")]


def test_odd_rows(frame):
    notice = "Released under the MIT License."
    rows = [(1, None, 1), (2, "", 1), (3, notice, 1), (3, notice, 1), (4, "word " * 200_000 + "\n" + notice, 1), (5, "!!", 1)]
    got = scan_licenses(frame(rows, "doc_id long, text string, dice int")).collect()
    assert sorted((r.doc_id, r.license_id, r.start) for r in got) == [(3, "MIT", 0), (3, "MIT", 0), (4, "MIT", 1_000_001)]
    assert scan_licenses(frame([], "doc_id long, text string")).collect() == []


def test_every_template_is_its_own_licence_alone():
    index = TemplateIndex(TEMPLATES, 0.9)
    for license_id, variants in TEMPLATES.items():
        for text in variants:
            for around in ("{}", "Words of a page before it.\n{}\nWords of a page after it.", "Read this: {} Thank you for it."):
                found = scan_text(around.format(text), index)
                assert [f[0] for f in found] == [license_id], (text, found)


def test_neighbouring_licences_are_told_apart():
    index = TemplateIndex(TEMPLATES, 0.9)
    for text, license_id in [
            ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or any later version.", "LGPL-3.0"),
            ("It is available under the GNU AGPLv3 and nothing else.", "AGPL-3.0"),
            ("Photographs are licensed under CC BY-ND 4.0 unless marked.", "CC-BY-ND-4.0")]:
        assert [f[0] for f in scan_text(text, index)] == [license_id]


def test_denied_notices_do_not_count():
    index = TemplateIndex(TEMPLATES, 0.9)
    for text in ("Not released under the MIT License.", "This isn't licensed under the MIT License.", "It is not\nreleased under the MIT License.",
                 "No longer available under the MIT License"):
        assert scan_text(text, index) == []
    for text in ("It is not only released under the MIT License.", "Do not worry. Released under the MIT License.",
                 "Not released under the MIT License until May. Now released under the MIT License."):
        assert [f[0] for f in scan_text(text, index)] == ["MIT"]


def test_templates_from_a_table(frame, monkeypatch):
    table = frame([("House-1", "You may read this at home but not on a train", 1), ("House-1", None, 1), (None, "x", 1)],
                  "license_id string, text string, dice int")
    docs = frame([(1, "Note: you may read this at home, but not on a train!"), (2, "Released under the MIT License.")], "doc_id long, text string")
    assert [(r.doc_id, r.license_id) for r in scan_licenses(docs, templates=templates_from(table)).collect()] == [(1, "House-1")]
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_CHARS", 10)
    with pytest.raises(ValueError, match="characters"):
        templates_from(table)
