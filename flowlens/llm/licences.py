"""Licences named or quoted in documents.

Texts are cut into sentences, and each sentence is looked up, in a normal form,
among the known sentences of licences. What is left of a text is the sequence
of the sentences known, and a licence is recognised where the sequence holds
the sentences of one of its rules in their order. A stray sentence that several
licences share therefore proves nothing by itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier.
SENTENCES = {
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-duty": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License '
                    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 'without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell '
                 'copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the '
                 'following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-named": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software",
    "gpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation",
    "gpl2-later": "either version 2 of the License, or (at your option) any later version",
    "bsd-permit": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission",
    "library-free": "This library is free software",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation",
    "lgpl21-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version",
    "agpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "epl-available": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                     "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "epl-accompanies": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                       "License v2.0 which accompanies this distribution",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-named": "Distributed under the Boost Software License, Version 1.0",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the '
                   'software and accompanying documentation covered by this license (the "Software") to use, reproduce, '
                   'display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, '
                   'and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

#: SPDX identifier, and the sentences that name or grant the licence, in order.
#: Where several rules fit, all their licences are reported; a rule named in
#: SUPERSEDES gives way to a longer one.
RULES = [
    ("Apache-2.0", ("apache-named",)),
    ("Apache-2.0", ("apache-grant", "apache-duty")),
    ("Apache-2.0", ("apache-duty", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-only", ("gpl3-named",)),
    ("GPL-2.0-only", ("gpl2-named",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-grant")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-terms", "gpl2-later")),
    ("BSD-2-Clause", ("bsd-permit", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("LGPL-2.1-or-later", ("library-free", "lgpl-terms", "lgpl21-later")),
    ("LGPL-2.1-or-later", ("gpl-free", "lgpl-terms", "lgpl21-later")),
    ("LGPL-3.0-or-later", ("library-free", "lgpl3-grant")),
    ("LGPL-3.0-or-later", ("gpl-free", "lgpl3-grant")),
    ("AGPL-3.0-or-later", ("gpl-free", "agpl3-grant")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("EPL-2.0", ("epl-available",)),
    ("EPL-2.0", ("epl-accompanies",)),
    ("Unlicense", ("unlicense",)),
    ("BSL-1.0", ("boost-named",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("MPL-2.0", ("mpl-subject",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-long",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-long",)),
]
SUPERSEDES = {"BSD-3-Clause": "BSD-2-Clause"}

#: Every known sentence holds one of these; texts without them are not cut up.
MARKER = "(?i)licen[sc]e|redistribut|permission|free software|version 2|public domain"

#: A line that names licences by their SPDX identifiers.
_SPDX = (r"(?i)SPDX-License-Identifier:[ \t]*([(]*[a-z0-9.+-]+[)]*"
         r"(?:[ \t]+(?:and|or|with)[ \t]+[(]*[a-z0-9.+-]+[)]*)*)")
#: The holder's own name, in a text that has lost its signs.
_HOLDER = r"neither the name of (?:[^;:!?]{1,200}?)\snor the names of its\s+contributors"

_NOISE = r"[^\p{L}\p{N}.;:!?\n]+"
#: The number or letter of a list item, which has lost its brackets.
_MARK = r"(?:(?:[0-9]{1,2}|[a-z]|[ivx]{1,4})[.]?\s+)?"
#: A sentence ends at a stop before white space, and at a blank line. The marks
#: of list items are not part of it.
_END = r"(?:[.;:!?]+(?=\s|$)|\n\s*\n)\s*" + _MARK
_LINE_END = r"(?:[.;:!?]*\s*\n\s*|[.;:!?]+(?=\s|$)\s*)" + _MARK


def normal_form(sentence: str) -> str:
    """The form in which sentences are compared; the SQL below does the same.

    A stop inside a sentence, as in an address, ends it here as in any text, and
    the part before it stands for the sentence.
    """
    text = re.sub(r"[^\w.;:!?\n]+|_", " ", sentence.lower().replace("licence", "license"))
    text = re.split(r"[.;:!?]+\s", text)[0]
    return re.sub(r"\s+", " ", re.sub(r"[.;:!?]+(?=\s|$)", "", text)).strip()


def _follows(order: tuple[str, ...]):
    """Whether either reading holds the sentences of a rule one after the other."""
    wanted = F.lit(f" {' '.join(order)} ")
    hold = [F.contains(F.concat(F.lit(" "), F.array_join(reading, " "), F.lit(" ")), wanted) for reading in ("prose", "lines")]
    return hold[0] | hold[1]


def licences(documents: DataFrame) -> DataFrame:
    """Recognise licences in every text, with SQL functions alone.

    Returns a row per input row: doc_id, ``licences`` (sorted SPDX identifiers),
    and ``sentences``, the identifiers of the known sentences in their order.
    Lines are read both as they stand and as wrapped prose. Covered are Apache,
    MIT, BSD (with any holder's name), ISC, GPL, LGPL, AGPL, MPL, EPL, Boost, zlib,
    Unlicense and Creative Commons 4.0 terms in the versions of RULES. Lines with
    an SPDX identifier are taken at their word, whatever licence they name. A null or empty text
    has neither. Each row is judged alone; an empty table gives an empty result.
    """
    known = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (normal_form(text), name)])
    clean = F.regexp_replace(F.regexp_replace(F.lower("text"), "licence", "license"), _NOISE, " ")
    clean = F.regexp_replace(clean, _HOLDER, "neither the name of the copyright holder nor the names of its contributors")
    # An exception after "with" is not a licence.
    stated = F.transform(F.regexp_extract_all("text", F.lit(_SPDX), 1), lambda s: F.regexp_replace(s, r"(?i)\s+with\s+\S+", ""))
    stated = F.filter(F.flatten(F.transform(stated, lambda s: F.split(s, r"(?i)\s+(?:and|or)\s+|[()]"))), lambda s: s != "")

    def recognised(ends: str):
        parts = F.split(F.col("clean"), ends)
        names = F.transform(parts, lambda s: F.element_at(
            known, F.trim(F.regexp_replace(F.regexp_replace(s, r"[.;:!?]+(?=\s|$)", ""), r"\s+", " "))))
        return F.filter(names, lambda n: n.isNotNull())

    marked = F.col("text").rlike(MARKER)
    marked = documents.select("doc_id", F.when(marked, clean).alias("clean"), F.when(marked, stated).alias("stated"))
    read = marked.select("doc_id", "stated", recognised(_END).alias("prose"), recognised(_LINE_END).alias("lines"))
    found = F.array(*[
        F.when(_follows(order), F.lit(licence)) for licence, order in RULES])
    result = read.select("doc_id", F.expr("if(size(lines) > size(prose), lines, prose)").alias("sentences"),
                         F.array_sort(F.array_union(F.array_compact(found), F.coalesce("stated", F.expr(
                             "cast(array() as array<string>)")))).alias("all"))
    dropped = F.array_compact(F.array(*[
        F.when(F.array_contains("all", longer), F.lit(shorter)) for longer, shorter in SUPERSEDES.items()]))
    nothing = F.expr("cast(array() as array<string>)")
    return result.select("doc_id", F.coalesce(F.array_except("all", dropped), nothing).alias("licences"),
                         F.coalesce("sentences", nothing).alias("sentences"))
