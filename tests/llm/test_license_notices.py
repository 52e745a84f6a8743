"""License notices: texts, headers and sentences as they are usually wrapped, near misses and odd rows."""

import textwrap

import pytest

from rxrecon.llm.license_notices import license_notices, notices
from rxrecon.llm.license_texts import PASSAGES

# Made-up prose around the notices.
PROSE = "The parser reads one file at a time and keeps what it has seen"
GPL = next(t.text for t in PASSAGES if t.license == "GPL-3.0")
DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
)


def licenses(text):
    return [n["license"] for n in notices(text)]


@pytest.mark.parametrize("template", PASSAGES, ids=lambda t: f"{t.license} {t.text[:20]}")
@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_passages_are_found_however_they_are_wrapped(template, mark):
    wrapped = textwrap.indent(textwrap.fill(template.text, 72), mark, lambda line: True)
    text = f"{PROSE}\n\n{wrapped}\n{mark}\n{PROSE}."
    assert licenses(text) == [template.license]
    assert licenses(f"{text}\n{text}") == [template.license] * 2


def test_a_notice_ends_with_its_passage():
    text = f"{PROSE}.\n{GPL}\n\n{DISCLAIMER}\n{PROSE}"
    (found,) = notices(text)
    assert text[found["start"] : found["end"]] == GPL[len("This program ") : -1]


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Released under the MIT License.", "MIT"),
        ("This tool is licensed under the terms of the\nMIT license.", "MIT"),
        ("This work is under the GNU General Public License v3.0.", "GPL-3.0"),
        ("Licensed under the GNU General Public\nLicense, version 2.", "GPL-2.0"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ],
)
def test_sentences(text, license):
    assert licenses(f"{PROSE}\n{text}\n{PROSE}") == [license]


@pytest.mark.parametrize(
    "text",
    [
        "This tool is not licensed under the MIT License.",
        "She lost her driving license in 2004.",
        "Permission is hereby granted to enter the building after six.",
        "Redistribution and use in schools is planned for spring.",
        "Licensed under the Acme License, version 2.",
    ],
)
def test_near_misses(text):
    assert licenses(f"{PROSE}.\n{text}\n{PROSE}.") == []


def test_a_sentence_without_end():
    assert licenses(f"{PROSE} license " * 50_000) == []
    assert licenses(f"{PROSE} " * 50_000 + "\nReleased under the MIT License.") == ["MIT"]


def test_odd_rows(spark):
    long = f"{PROSE} " * 20_000
    rows = [(1, None, "x"), (2, "", None), (3, f"{long}.\n{GPL}\n{long}", ""), (3, f"{long}.\n{GPL}\n{long}", ""), (None, GPL, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    found = {(r.id, tuple(n.license for n in r.notices)) for r in license_notices(docs).collect()}
    assert found == {(1, ()), (2, ()), (3, ("GPL-3.0",)), (None, ("GPL-3.0",))}
    assert license_notices(docs.limit(0)).count() == 0
