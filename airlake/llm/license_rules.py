"""Licence recognition from the sentences of licence texts and notices."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def _redistribute(*terms: str) -> tuple[str, ...]:
    """The grant of the GNU licences, as programs, libraries and single files word it."""
    return tuple(f"this {work} is free software you can redistribute it and or modify it under the "
                 f"terms of {term}" for work in ("program", "library", "file", "software")
                 for term in terms)


# Sentence identifier -> wordings, as they stand after normalising.  A wording may run over several
# sentences of a text: notices differ in their semicolons, colons and line breaks.
SENTENCES: dict[str, Sequence[str]] = {
    "all-rights": ("all rights reserved",),
    "apache-2-named": (
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "released under the apache license 2 0"),
    "apache-2-compliance": (
        "you may not use this file except in compliance with the license",),
    "apache-2-copy": (
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
        "you may obtain a copy of the license at https www apache org licenses license 2 0"),
    "as-is-basis": (
        "unless required by applicable law or agreed to in writing software distributed under the "
        "license is distributed on an as is basis without warranties or conditions of any kind "
        "either express or implied",),
    "mit-named": ("released under the mit license", "licensed under the mit license",
                  "this project is licensed under the mit license"),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without "
        "restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom "
        "the software is furnished to do so subject to the following conditions",),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software",),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of "
        "conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution",),
    "bsd-endorse": (
        "neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission",),
    "gpl-3-named": (
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu gpl v3"),
    "gpl-3-later": _redistribute(
        "the gnu general public license as published by the free software foundation either "
        "version 3 of the license or at your option any later version"),
    "gpl-2-later": _redistribute(
        "the gnu general public license as published by the free software foundation either "
        "version 2 of the license or at your option any later version"),
    "gpl-2-only": _redistribute(
        "the gnu general public license version 2 as published by the free software foundation",
        "the gnu general public license as published by the free software foundation version 2",
        "the gnu general public license as published by the free software foundation version 2 of "
        "the license"),
    "gpl-2-named": (
        "this work is licensed under the gnu general public license version 2",
        "licensed under the gnu general public license version 2",
        "released under the gnu gpl v2"),
    "lgpl-3-later": _redistribute(
        "the gnu lesser general public license as published by the free software foundation either "
        "version 3 of the license or at your option any later version"),
    "lgpl-2-1-later": _redistribute(
        "the gnu lesser general public license as published by the free software foundation either "
        "version 2 1 of the license or at your option any later version"),
    "lgpl-2-later": _redistribute(
        "the gnu library general public license as published by the free software foundation "
        "either version 2 of the license or at your option any later version"),
    "agpl-3-later": _redistribute(
        "the gnu affero general public license as published by the free software foundation either "
        "version 3 of the license or at your option any later version"),
    "mpl-2-terms": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",),
    "isc-grant": tuple(
        f"permission to use copy modify {joint} distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies" for joint in ("and or", "and")),
    "cc-by-named": ("licensed under cc by 4 0",
                    "this work is licensed under a creative commons attribution 4 0 "
                    "international license"),
    "cc-by-sa-named": ("licensed under cc by sa 4 0",),
    "cc-by-nc-named": ("licensed under cc by nc 4 0",),
    "cc0-named": ("released under cc0 1 0", "licensed under cc0 1 0"),
}

# Ordered rules: a licence is recognised where these sentences follow each other.  The first rule
# that fits at a sentence wins, so longer rules stand before their parts.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache-2-named", "apache-2-compliance", "apache-2-copy", "as-is-basis")),
    ("Apache-2.0", ("apache-2-named",)),
    ("MIT", ("mit-named", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-3.0-only", ("gpl-3-named",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-2.0-only", ("gpl-2-only",)),
    ("GPL-2.0-only", ("gpl-2-named",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2-1-later",)),
    ("LGPL-2.0-or-later", ("lgpl-2-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("MPL-2.0", ("mpl-2-terms",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-4.0", ("cc-by-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-named",)),
    ("CC0-1.0", ("cc0-named",)),
    ("All rights reserved", ("all-rights",)),
)

# Where a wording names somebody: the pattern that stands for it, and the name used in SENTENCES.
NAMED = re.compile(r"^neither the names? of .+? nor the names of (?:its|their|any) contributors")
HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# Most other sentences between two sentences of one rule.
MOST_BETWEEN = 20

# A sentence ends at a mark followed by white space, at a semicolon or colon, and with its line
# where the next line starts a new sentence or list item.
SENTENCE = re.compile(r"(?:[^.!?;:\n]|[.!?:](?=\S)|[.](?=\s+nor\b)|\n(?=[ \t*#/]*[a-z0-9(\"]))+")
# The line by which source files name their licences.
DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n*<]+)", re.IGNORECASE)
NOT_WORD = re.compile(r"[\W_]+")


def normalise(sentence: str) -> str:
    """Lower-case words with single spaces; marks, quotes and comment signs do not count."""
    return NAMED.sub(HOLDER, NOT_WORD.sub(" ", sentence).strip().lower())


def beginnings(known: Mapping[str, str]) -> frozenset[str]:
    """The first words of every wording, from one word to all of them."""
    return frozenset(" ".join(words[:n]) for words in map(str.split, known)
                     for n in range(1, len(words) + 1))


def known_sentences(text: str, known: Mapping[str, str],
                    begun: frozenset[str]) -> list[tuple[str, int, int, int]]:
    """Name, character range and last sentence of the known wordings, each as long as possible.

    A wording begins and ends with a sentence of the text and may have further ends in between.
    """
    parts = [(words, match.start(), match.end()) for match in SENTENCE.finditer(text)
             if (words := normalise(match.group()))]
    found, at = [], 0
    while at < len(parts):
        words, start, _ = parts[at]
        last, longest = at, None
        while words in begun:
            if words in known:
                longest = (known[words], start, parts[last][2], last), last
            last += 1
            if last == len(parts):
                break
            words += " " + parts[last][0]
        if longest:
            found.append(longest[0])
            at = longest[1]
        at += 1
    return found


def find_licences(text: str | None, known: Mapping[str, str], begun: frozenset[str],
                  rules: Sequence[tuple[str, tuple[str, ...]]]) -> list[dict]:
    """Licences recognised in one text, with the character range of their sentences.

    Up to ``MOST_BETWEEN`` other sentences may stand between two of a rule.  Licences that a file's
    identifier line names count too.
    """
    found = known_sentences(text or "", known, begun)
    identifiers, at, licences = tuple(f[0] for f in found), 0, []
    while at < len(found):
        for licence, order in rules:
            run = found[at:at + len(order)]
            if identifiers[at:at + len(order)] == order and all(
                    b[3] - a[3] <= MOST_BETWEEN + 1 for a, b in zip(run, run[1:])):
                licences.append({"license": licence, "start": found[at][1],
                                 "end": found[at + len(order) - 1][2]})
                at += len(order)
                break
        else:
            at += 1
    names = {licence.lower(): licence for licence, _ in rules}
    for line in DECLARED.finditer(text or ""):
        licences += [{"license": names[name], "start": line.start(), "end": line.end()}
                     for name in re.findall(r"[\w.+-]+", line[1].lower()) if name in names]
    return sorted(licences, key=lambda found: found["start"])


def scan_licences(docs: DataFrame, sentences: Mapping[str, Sequence[str]] = SENTENCES,
                  rules: Sequence[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """Recognise the licences that each whole text states.

    Returns ``doc_id``, ``licenses`` (their names, sorted, each once) and ``found`` (name and
    character range of each place, in text order).  Both are empty for NULL texts and texts without
    a known sentence.  A wording listed under two identifiers counts as the later one.
    """
    known = {normalise(wording): name for name, wordings in sentences.items()
             for wording in wordings}
    begun = beginnings(known)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_licences(text, known, begun, rules) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(), "found": found,
                "licenses": [sorted({f["license"] for f in one}) for one in found]})

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id long, licenses array<string>, "
              "found array<struct<license: string, start: int, end: int>>")
