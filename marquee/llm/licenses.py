"""Finds licence texts and licence notices in documents.

Texts are normalised to words without case, punctuation and markup, and
compared with templates by the Dice coefficient of their sets of word bigrams:
``2 * shared / (bigrams of the text + bigrams of the template)``.  A document
is compared as a whole, by paragraph and by line, so that a licence file, a
pasted licence and a one-line notice are all found.  Windows of each template's
size run over the words as well, across line and paragraph breaks, so that a
notice is found whatever stands around it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_batches

# The two-clause and the three-clause BSD licence share all but one clause.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

# Licence notices and short licence texts by SPDX identifier.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        BSD_NO_ENDORSEMENT,
        f"{BSD_CONDITIONS} 3. {BSD_NO_ENDORSEMENT} {BSD_DISCLAIMER}",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}

# What notices call a licence.
NAMES: dict[str, list[str]] = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0",
                   "Apache 2.0", "Apache 2 License"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "MIT Open Source License"],
    "ISC": ["ISC License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU General Public License v3.0",
                "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3", "GPL v3", "GPLv3", "GPL-3.0", "GPL version 3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU General Public License v2.0",
                "GNU GPL version 2", "GNU GPL v2", "GNU GPLv2", "GPL v2", "GPLv2", "GPL-2.0", "GPL version 2"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "GNU AGPL v3",
                 "GNU AGPLv3", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU LGPL v3",
                 "GNU LGPLv3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1",
                 "GNU LGPLv2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "Unlicense": ["Unlicense"],
}
for _id, _names in NAMES.items():
    TEMPLATES[_id] += [f"{_before} {_name}" for _name in _names for _before in (
        "under the", "under the terms of the", "licensed under", "released under", "distributed under", "available under")]
    TEMPLATES[_id].append(f"SPDX-License-Identifier: {_id}")

MIN_DICE = 0.9
# Templates are compared in every task, so a table of them may hold this many characters at most.
MAX_TEMPLATE_CHARS = 16 << 20

_WORDS = re.compile(r"[^\W_]+")
# A denial up to two words before a notice: "not released under the ...".
_DENIED = re.compile(r"(?:\b(?:not|never|nor|no longer)|n['\u2019]t)\b(?![^\w.!?]+(?:only|just)\b)(?:[^\w.!?]+\w+){0,2}[^\w.!?]*$", re.I)
_PARAGRAPHS = re.compile(r"\n[^\S\n]*\n\s*")


def bigrams(text: str) -> set[tuple[str, str]]:
    """Word bigrams of the normalised text; a single word pairs with the empty word."""
    words = _WORDS.findall(text.lower())
    return set(zip(words, words[1:])) if len(words) != 1 else {(words[0], "")}


class TemplateIndex:
    """Templates sorted by bigram count, so that only those of a fitting size are compared."""

    def __init__(self, templates: Mapping[str, list[str]], min_dice: float) -> None:
        self.min_dice = min_dice
        self.entries = sorted(
            ((len(grams), license_id, grams) for license_id, variants in templates.items()
             for grams in map(bigrams, variants) if grams), key=lambda e: e[:2])
        self.known = set().union(*(e[2] for e in self.entries))
        # Words of each template, repeats included, and the shared bigrams without which no window can match.
        self.windows = sorted({(license_id, len(_WORDS.findall(text.lower())), frozenset(bigrams(text)))
                               for license_id, variants in templates.items() for text in variants if bigrams(text)},
                              key=lambda w: (w[0], w[1], sorted(w[2])))
        self.rarest = {grams: self.bounds(len(grams))[0] for *_, grams in self.windows}
        self.largest = self.bounds(self.entries[-1][0])[1] if self.entries else 0

    def bounds(self, size: int) -> tuple[float, float]:
        """Sizes of sets that can reach ``min_dice`` with a set of ``size``."""
        ratio = self.min_dice / (2 - self.min_dice)
        return size * ratio, size / ratio

    def best(self, grams: set[tuple[str, str]]) -> tuple[str, float] | None:
        """The licence with the highest coefficient of at least ``min_dice``; ties go to the smaller identifier."""
        shared = grams & self.known
        low, high = self.bounds(len(grams))
        # Only the known bigrams can match, so they bound the coefficient as well.
        if not shared or 2 * len(shared) < self.min_dice * (len(grams) + low):
            return None
        found = [(2 * len(shared & t) / (len(grams) + n), license_id)
                 for n, license_id, t in self.entries if low <= n <= high]
        dice, license_id = min(found, key=lambda f: (-f[0], f[1]), default=(0.0, ""))
        return (license_id, dice) if dice >= self.min_dice else None


def passages(text: str, grams: set[tuple[str, str]], index: TemplateIndex) -> list[tuple[str, float, str, int, int]]:
    """Windows of the templates' sizes that match: (licence, coefficient, kind, start, length).

    ``grams`` are the bigrams of the whole text.  Licences share wordings, so
    a window counts only if a better match of another licence doesn't hold
    most of its matching words.
    """
    shared = grams & index.known
    fitting = [w for w in index.windows if len(shared & w[2]) >= index.rarest[w[2]]] if shared else []
    if not fitting:
        return []
    spans = [m.span() for m in _WORDS.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    pairs = list(zip(words, words[1:]))
    places = [i for i, pair in enumerate(pairs) if pair in shared]
    found = []
    for license_id, size, template in fitting:
        hits = [i for i in places if pairs[i] in template]
        least, best, free = index.rarest[template], None, 0
        for k, start in enumerate(hits):
            if best and start >= best[1] + size:
                found.append(best)
                best = None
            if start < free:
                continue
            end = bisect_left(hits, start + size - 1, k)
            if end - k < least:
                continue
            window = set(pairs[start:start + size - 1])
            dice = 2 * len(window & template) / (len(window) + len(template))
            if dice >= index.min_dice and (best is None or dice > best[0]):
                best = (dice, start, size, license_id, hits[k:end])
                # Nothing that overlaps a perfect match is better.
                free = start + size - 1 if dice == 1 else 0
        if best:
            found.append(best)
    owner: dict[int, str] = {}
    kept = []
    for dice, start, size, license_id, hits in sorted(found, key=lambda f: (-f[0], -f[2], f[1], f[3])):
        holders = Counter(owner.get(i, license_id) for i in hits)
        if 2 * holders[license_id] >= len(hits):
            owner.update((i, license_id) for i in hits if i not in owner)
            begin, stop = spans[start][0], spans[min(start + size, len(spans)) - 1][1]
            kept.append((license_id, dice, "passage", begin, stop - begin))
    return kept


def segments(text: str) -> Iterator[tuple[str, int, str]]:
    """(kind, position in characters, text) of the document, its paragraphs and its lines; no repeats of one stretch."""
    yield "document", 0, text
    start = 0
    for gap in [*_PARAGRAPHS.finditer(text), None]:
        end = gap.start() if gap else len(text)
        if end - start < len(text):
            yield "paragraph", start, text[start:end]
        at = start
        lines = text[start:end].split("\n")
        for line in lines if len(lines) > 1 else ():
            yield "line", at, line
            at += len(line) + 1
        start = gap.end() if gap else end


def scan_text(text: str, index: TemplateIndex) -> list[tuple[str, float, str, int, int]]:
    """Per licence found its best match: (licence, coefficient, kind, start, length).

    A match right after a denial ("not released under the ...") doesn't count.
    """
    best: dict[str, tuple[str, float, str, int, int]] = {}
    everything: set[tuple[str, str]] = set()

    def keep(hit: tuple[str, float, str, int, int]) -> None:
        if (hit[0] not in best or hit[1] > best[hit[0]][1]) and not _DENIED.search(text, max(0, hit[3] - 60), hit[3]):
            best[hit[0]] = hit

    # Sizes count distinct bigrams: repeated lines don't hide a licence.
    for kind, start, part in segments(text):
        grams = bigrams(part)
        if kind == "document":
            everything = grams
        if not grams or len(grams) > index.largest:
            continue
        hit = index.best(grams)
        if hit:
            keep((*hit, kind, start, len(part)))
    for passage in passages(text, everything, index):
        keep(passage)
    return [best[k] for k in sorted(best)]


def templates_from(table: DataFrame) -> dict[str, list[str]]:
    """Templates from a table ``license_id, text``, for instance full licence texts; rows with a null don't count.

    Fails if the texts exceed ``MAX_TEMPLATE_CHARS``.
    """
    texts = table.select("license_id", "text").dropna().distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_TEMPLATE_CHARS:
        raise ValueError(f"The licence templates have {size} characters, more than {MAX_TEMPLATE_CHARS}")
    found: dict[str, list[str]] = {}
    for row in texts.orderBy("license_id", "text").collect():
        found.setdefault(row.license_id, []).append(row.text)
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Licences found: ``doc_id, license_id, dice, kind, start, length``, one row per document and licence.

    ``kind`` says whether the whole document, a paragraph, a line or a passage
    between other words matched best, and ``start`` and ``length`` say where, in characters.
    ``templates`` replaces the built-in ones; :func:`templates_from` reads them from a table.
    Documents without a licence, with a null or an empty text have no rows; a repeated
    document repeats its rows.  Only the id and the text are read, so extra
    columns don't matter.  One pass over the texts, no shuffle.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates, min_dice)

    def scan(batch: pa.RecordBatch) -> list:
        rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for hit in scan_text(text or "", index)]
        return list(zip(*rows)) if rows else [[]] * 6

    keyed = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return map_batches(keyed, "doc_id long, license_id string, dice double, kind string, start int, length int", scan)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in the documents."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
