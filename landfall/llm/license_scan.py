"""Recognising licences by the order of their sentences, with column expressions only.

A text is cut into sentences and normalised to lower-case words.  Known
wordings are replaced by their identifiers, wherever in a sentence they stand
and however their lines are wrapped.  A licence is found where its rule's
identifiers appear in order; other sentences may stand between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wordings of known sentences. Each is written as normalised: lower-case words and numbers.
SENTENCES = {
    "apache-comply": ("you may not use this file except in compliance with the license",),
    "apache-copy": ("you may obtain a copy of the license at",),
    "apache-as-is": ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",),
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    ),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "bsd-source": ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",),
    "bsd-binary": ("redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",),
    # The holder's own name often stands before these words.
    "bsd-names": ("nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",),
    "isc-grant": tuple(f"permission to use copy modify {both} distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies" for both in ("and or", "and")),
    # The program's own name often stands before "is free software".
    "gpl3-grant": ("is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",),
    "gpl2-grant": ("is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",),
    "gpl-no-warranty": ("is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",),
    "all-rights": ("all rights reserved",),
}

#: What comes before a licence's name where a text states it, and words that deny the statement.
STATES = (
    r"(?:(?:licensed|released|distributed|published|provided|available|covered|modify it|licenses this file to you) under(?: the terms(?: and conditions)? of)?"
    r"|subject to the terms of|governed by(?: the terms of)?)(?: either(?: of)?)?(?: the| an| a)? "
)
#: What comes between two names in one statement.
ALSO = r"(?: license)? (?:and or|or|and)(?: under)?(?: the| an| a)? "
DENIES = r"(?:not|never|longer|isn t|aren t|wasn t|not be|never be)"


def _gpl(n: int) -> tuple[str, ...]:
    names = ("gnu general public license", "gnu general public license gpl", "general public license", "gnu gpl", "gpl")
    versions = (f"version {n}", f"version {n} 0", f"v{n}", f"v{n} 0", f"v {n}", f"v {n} 0", f"{n}", f"{n} 0")
    return (*[f"{name} {v}" for name in names for v in versions], *[f"version {n} of the {name}" for name in names], f"gplv{n}", f"gnu gplv{n}")


def _bsd(n: int) -> tuple[str, ...]:
    return (f"bsd {n} clause", f"bsd {n} clause license", f"{n} clause bsd license", f"{n} clause bsd")


def _cc(short: str, *long: str) -> tuple[str, ...]:
    works = [f"{cc} {kind} 4 0" for cc in ("creative commons", "cc") for kind in (short, *long)]
    return (*works, *[f"{work} international" for work in works])


#: Names of licences in the sentences that state them.
STATEMENTS = {
    "apache-statement": tuple(f"{name} {v}" for name in ("apache license", "apache software license", "apache") for v in ("version 2 0", "version 2", "v2 0", "v2", "v 2 0", "2 0", "2")),
    "mit-statement": ("mit license", "mit open source license", "mit x11 license", "mit expat license", "expat license", "mit"),
    "bsd-3-statement": (*_bsd(3), "new bsd license", "modified bsd license"),
    "bsd-2-statement": (*_bsd(2), "simplified bsd license"),
    "isc-statement": ("isc license",),
    "gpl3-statement": _gpl(3),
    "gpl2-statement": _gpl(2),
    "mpl2-statement": tuple(f"{name} {v}" for name in ("mozilla public license", "mozilla public license mpl", "mpl") for v in ("version 2 0", "version 2", "v 2 0", "v2 0", "v2", "2 0")),
    "cc-by-nc-4-statement": _cc("by nc", "attribution noncommercial", "attribution non commercial"),
    "cc-by-4-statement": _cc("by", "attribution"),
    "cc-by-sa-4-statement": _cc("by sa", "attribution sharealike", "attribution share alike"),
}

#: Licences and the sentences that state them, in order.
RULES = (
    ("Apache-2.0", ("apache-statement",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-statement",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-3-statement",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-2-statement",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-statement",)),
    ("GPL-3.0", ("gpl3-statement",)),
    ("GPL-3.0", ("gpl3-grant", "gpl-no-warranty")),
    ("GPL-2.0", ("gpl2-statement",)),
    ("GPL-2.0", ("gpl2-grant", "gpl-no-warranty")),
    ("MPL-2.0", ("mpl2-statement",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-statement",)),
    ("CC-BY-4.0", ("cc-by-4-statement",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-statement",)),
    ("proprietary", ("all-rights",)),
)
#: A longer rule that makes a shorter one void.
INSTEAD = {RULES[5]: RULES[3]}

#: Ends of sentences in normalised text.
END = "\f"


def _any(wordings) -> str:
    """A pattern for any of the wordings, longest first."""
    return "(?:" + "|".join(sorted(wordings, key=len, reverse=True)) + ")"


_NAMES = _any(name for names in STATEMENTS.values() for name in names if name != "mit")
# "MIT" alone is also a university, so there the sentence must end or name another licence.
_NAME = rf"(?:{_NAMES}|mit(?= ?(?:{END}|$)| (?:or|and) ))"
_SENTENCE = _any(wording for own in SENTENCES.values() for wording in own)
# \G is where the last match ended.
KNOWN = rf"(?:(?<![^ {END}])(?:(?<!\b{DENIES} ){STATES}{_NAME}|{_SENTENCE})|\G(?<!^){ALSO}{_NAME})(?![^ {END}])"


def sentence_words(text: Column) -> Column:
    """Lower-case words of a text between single blanks, with :data:`END` between sentences.

    A sentence ends at a stop followed by white space, unless a number comes
    next as in "v. 2.0", and at an empty line, which may hold comment signs.
    Other line breaks are white space.
    """
    cut = F.regexp_replace(F.lower(text), r"[.!?][\"')\]]*\s+(?=[^\s\d])|\n[^\p{L}\p{N}\n]*\n", END)
    words = F.regexp_replace(cut, rf"[^\p{{L}}\p{{N}}{END}]+", " ")
    return F.regexp_replace(words, r"\blicence", "license")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each text states.

    Returns ``doc_id``, ``sentence_ids`` (identifiers of the known sentences,
    in order) and ``licenses`` (in the order of :data:`RULES`, each once), one
    row per row of ``docs``.  Both are empty for null text and for texts
    without known sentences.  Other columns are not read.
    """
    known = F.create_map(*[F.lit(x) for name, wordings in (SENTENCES | STATEMENTS).items() for wording in wordings for x in (wording, name)])
    own = F.regexp_extract_all(sentence_words(F.coalesce(F.col("text"), F.lit(""))), F.lit(KNOWN), F.lit(0))
    found = docs.select("doc_id", F.transform(own, lambda s: F.element_at(known, F.regexp_replace(s, f"^(?:{STATES}|{ALSO})", ""))).alias("sentence_ids"))
    # Identifiers between blanks, so that a rule is its identifiers in order with anything between.
    order = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    rules = {rule: order.like("%" + "%".join(f" {i} " for i in rule[1]) + "%") for rule in RULES}
    holds: dict[str, Column] = {}
    for rule, here in rules.items():
        if rule in INSTEAD:
            here = here & ~rules[INSTEAD[rule]]
        holds[rule[0]] = holds[rule[0]] | here if rule[0] in holds else here
    stated = F.array_compact(F.array(*[F.when(here, F.lit(name)) for name, here in holds.items()]))
    return found.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, stated).otherwise(F.array().cast("array<string>")).alias("licenses"))
