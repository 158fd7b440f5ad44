"""Find licence statements in texts: sentences first, then rules over sequences of known sentences.

A sentence may be wrapped over the lines of a paragraph, also in a comment.  It is
normalised and mapped to the identifier of the licence sentence it is, if any.  Ordered rules then read a text's sequence of identifiers; the
first rule that fits at a place names the licence and takes the sentences it
fits, so a long licence is not also reported as the shorter ones it contains.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import texts_of

# Identifier and pattern of the licence sentences, over normalised text. The first full match counts.
SENTENCES = {
    "all-rights": r"(copyright .*)?all rights reserved",
    "copyright": r"(copyright|\(c\)|©) .*\b(19|20)\d\d\b.*",
    "spdx": r".*spdx[ -]license[ -]identifier:? \(?(?P<name>[a-z0-9.+-]+( (or|and|with) [a-z0-9.+-]+)*).*",
    "apache": r".*\b(licensed|released|available|distributed) under (the )?apache( software)? license,?( version| v)? ?(?P<version>\d(\.\d)?).*",
    "mit": r".*\b(licensed|released|available|distributed) under (the |an )?(terms of the )?(mit|expat)( license)?(?![\w/]).*",
    "bsd": r".*\b(licensed|released|available|distributed) under (the |an? )?(terms of the )?(?=.*\bbsd\b)(bsd[ -])?(?P<version>[234])[ -]?clause([ -]bsd)?( license)?",
    "mpl": r".*\b(under|subject to) the( terms of the)? mozilla public license,?( version| v\.?)? ?(?P<version>\d(\.\d)?).*",
    "cc0": r".*\b(cc0|public domain dedication)\b.*",
    "cc": r".*\b(licensed|released|available|distributed) under (a |the )?(creative commons|cc)[ -](?P<name>(by|attribution)([ -](nc|noncommercial|non-commercial))?([ -](sa|nd|sharealike|share-alike|noderivatives|noderivs))?)\b[ -]?(?P<version>\d\.\d)?.*",
    "gnu": r".*\b(licensed|released|available|distributed|redistribute it and/or modify it) under (the )?(terms of )?(the )?(?P<name>gnu (lesser |affero )?general public license),?( as published by the free software foundation[,;]?)?( either)?(( version| v\.?) ?(?P<version>\d(\.\d)?).*)?",
    "or-later": r"((.*\b)?version (?P<version>\d(\.\d)?) of the license, )?or( \(at your option\))? any later version",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted.*",
    "bsd-names": r"(neither the name of|the name of) .* (may|be used) .*endorse or promote products.*",
    "isc-grant": r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee is hereby granted.*",
    "unlicense": r"this is free and unencumbered software released into the public domain.*",
    "as-is": r"(the|this) software is provided (by .*)?\"?as is\"?.*",
    "other": r".*\b(licensed under|released under (the|a)\b.* licen[cs]e|under the terms of|permission is (hereby )?granted).*",
}

# Ordered rules: a licence and the sentences that state it; a sentence with "?" may be absent.
RULES = [
    ("{name}", ("spdx",)),
    ("MIT", ("copyright?", "all-rights?", "mit-grant", "mit-notice?", "as-is?")),
    ("ISC", ("copyright?", "all-rights?", "isc-grant", "as-is?")),
    ("Unlicense", ("unlicense", "as-is?")),
    ("BSD-3-Clause", ("copyright?", "all-rights?", "bsd-grant", "bsd-names", "as-is?")),
    ("BSD-2-Clause", ("copyright?", "all-rights?", "bsd-grant", "as-is?")),
    ("{name}-{version}-or-later", ("gnu", "or-later")),
    ("{name}-{version}", ("gnu",)),
    ("Apache-{version}", ("apache",)),
    ("MPL-{version}", ("mpl",)),
    ("BSD-{version}-Clause", ("bsd",)),
    ("MIT", ("mit",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-{name}-{version}", ("cc",)),
    ("all rights reserved", ("copyright?", "all-rights")),
    ("unknown licence", ("other",)),
]

GNU_NAMES = {
    "gnu general public license": "GPL",
    "gnu lesser general public license": "LGPL",
    "gnu affero general public license": "AGPL",
}

# Parts of Creative Commons names, written out.
COMMONS_NAMES = {
    "attribution": "by",
    "non-commercial": "nc",
    "noncommercial": "nc",
    "share-alike": "sa",
    "sharealike": "sa",
    "noderivatives": "nd",
    "noderivs": "nd",
}

# Every sentence pattern but the copyright line needs one of these, so other texts are not split at all.
CUES = ("licen", "all rights reserved", "permission", "redistribution", "cc0", "public domain", "as is", "terms of", "later version", "endorse")

_SPLIT = re.compile(r"\n|(?<=[.!?;])\s+|(?<=,)\s+(?=either\s+version\b)")
_HYPHENS = dict.fromkeys(map(ord, "\u2010\u2011\u2012\u2013\u2212"), "-") | dict.fromkeys(map(ord, "\u201c\u201d"), '"')
_MARKS = " \t\r\f*#/|>%;-"
_RANKS = {name: i for i, name in enumerate(SENTENCES)}
# The part of a licence sentence that its pattern needs is shorter than this, so no more lines are joined.
LONGEST = 600
# Line breaks with the comment marks after them.
_BREAK = re.compile(r"\n[\s*#/|>%;-]*")
# Parts of licence tags that are not all capitals.
_TAG_LOWER = ("-OR-LATER", "-ONLY")
_TAG_CASE = re.compile(r"-OR-LATER\b|-ONLY\b|\bAPACHE\b|\bCLAUSE\b")
_PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}


class Finding(NamedTuple):
    """A licence, the rule's sentences that were found, and their place in the text."""

    licence: str
    sentences: list[str]
    start: int
    end: int


def normalise(sentence: str) -> str:
    """Lower case, wrapped lines joined, single spaces, spelling and hyphens unified, no comment or list marks at either end."""
    joined = " ".join(line.strip(_MARKS) for line in sentence.split("\n"))
    return " ".join(joined.lower().replace("licence", "license").translate(_HYPHENS).split()).strip(" .;:,*#/-\"'")


def identify(sentence: str) -> tuple[str, dict] | None:
    """The identifier of a licence sentence with the name and version it states, or None."""
    text = normalise(sentence)
    cued = any(cue in text for cue in CUES)
    for name, pattern in _PATTERNS.items() if cued else [("copyright", _PATTERNS["copyright"])]:
        if match := pattern.fullmatch(text):
            return name, match.groupdict()
    return None


def _fit(rule: tuple[str, ...], names: list[str], at: int) -> int:
    """Where the sentences that ``rule`` takes from ``at`` on end; ``at`` if it doesn't fit."""
    i = at
    for part in rule:
        if i < len(names) and names[i] == part.rstrip("?"):
            i += 1
        elif not part.endswith("?"):
            return at
    return i


def _said(groups: dict) -> int:
    return sum(value is not None for value in groups.values())


def known_sentences(text: str) -> list[tuple[str, dict, int, int]]:
    """The licence sentences of a text in order: identifier, what it states, start and end.

    Each is the shortest run of lines of one sentence that fits a pattern, because a
    statement without a full stop ends with its line.  More lines replace what fewer
    gave if they fit an earlier pattern or state more, such as the version on the next line.
    """
    known: list[tuple[str, dict, int, int]] = []
    starts: list[int] = []
    start = 0
    for end in [*(m.end() for m in _SPLIT.finditer(text)), len(text)]:
        line = text[start:end].strip()
        if not line.strip(_MARKS):
            starts = [] if "\n" in text[start:end] else starts  # an empty line ends the paragraph
            start = end
            continue
        starts = [s for s in starts if end - s <= LONGEST] + [start]
        for at in reversed(starts):
            if len(known) > 1 and at < known[-2][3]:
                break
            if not (found := identify(text[at:end])):
                continue
            if known and at < known[-1][3]:
                name, groups, *_ = known[-1]
                if not (_RANKS[found[0]] < _RANKS[name] or (found[0] == name and _said(found[1]) > _said(groups))):
                    continue
                at = min(at, known.pop()[2])
            known.append((*found, at, end))
            break
        if line[-1] in ".!?;":
            starts = []
        start = end
    return known


def scan(text: str) -> list[Finding]:
    """The licences a text states, in order. Sentences between known ones don't break a sequence."""
    flat = _BREAK.sub(" ", text.lower())
    if not any(cue in flat for cue in CUES):
        return []
    known, found, i = known_sentences(text), [], 0
    names = [k[0] for k in known]
    while i < len(known):
        for licence, rule in RULES:
            if (end := _fit(rule, names, i)) > i:
                said = {k: v for _, groups, *_ in known[i:end] for k, v in groups.items() if v}
                name = said.get("name", "")
                if names[i] == "cc":
                    for written, short in COMMONS_NAMES.items():
                        name = name.replace(written, short)
                    name = name.replace(" ", "-")
                said["name"] = GNU_NAMES.get(name) or (_tag(name) if names[i] == "spdx" else name.upper())
                found.append(Finding(licence.format_map(_Blank(said)).rstrip("-"), names[i:end], known[i][2], known[end - 1][3]))
                i = end
                break
        else:
            i += 1
    return found


def _tag(name: str) -> str:
    """A licence tag in its usual spelling, such as Apache-2.0 or GPL-2.0-or-later."""
    return _TAG_CASE.sub(lambda m: m[0].lower() if m[0] in _TAG_LOWER else m[0].capitalize(), name.upper())


class _Blank(dict):
    """A version or name that a sentence leaves out is blank."""

    def __missing__(self, key: str) -> str:
        return ""


_FOUND = pa.list_(
    pa.struct([("licence", pa.string()), ("sentences", pa.list_(pa.string())), ("start", pa.int64()), ("end", pa.int64())])
)


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licences``: an array of licence, sentence identifiers and character span.

    The array is empty for null and empty texts and for texts without a known
    sentence.  A text that states a licence twice has it twice.
    """

    @F.arrow_udf("array<struct<licence:string,sentences:array<string>,start:long,end:long>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[f._asdict() for f in scan(t)] for t in texts_of(texts)], _FOUND)

    return docs.withColumn("licences", found(F.col(text)))
