"""Licence detection with ordered signature rules.

Each licence is described by patterns of its name. Rules combine a name with the ways a
text refers to a licence: an SPDX tag, a grant, its address, or the bare name. Licences
whose texts don't name them are also known by their wording. A rule is tried only on texts that hold its keyword. A detection inside a longer one is dropped,
and of equal places the rule of higher priority wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SPDX identifier, keyword, and pattern of the name. Spaces in patterns stand for any gap.
LICENSES = """
0BSD | bsd | (?:0BSD|Zero[- ]Clause BSD(?: License)?|BSD Zero[- ]Clause(?: License)?)
0BSD | clause | Zero[- ]Clause License
0BSD | public | Free Public License(?: 1\\.0\\.0)?
AFL-3.0 | academic | Academic Free License(?:,? v(?:ersion |\\.? ?)3\\.0)?
AGPL-3.0 | affero | (?:GNU )?Affero General Public License(?:,? (?:v\\.?|version) ?3)?
AGPL-3.0 | agpl | (?:GNU )?AGPL[- ]?v?3?
Apache-1.1 | apache | Apache (?:Software )?License,? (?:v\\.?|version) ?1\\.1
Apache-2.0 | apache | Apache (?:Software )?License(?:,? (?:v\\.?|version) ?2(?:\\.0)?)?
Apache-2.0 | apache | Apache[- ]2(?:\\.0)?
Artistic-2.0 | artistic | Artistic License(?: 2\\.0)?
BSD-2-Clause | bsd | (?:BSD[- ]2[- ]Clause|2[- ]Clause BSD|Simplified BSD|FreeBSD)(?: License)?
BSD-3-Clause | bsd | (?:BSD[- ]3[- ]Clause|3[- ]Clause BSD|(?:New|Revised|Modified) BSD)(?: License)?
BSD-4-Clause | bsd | (?:BSD[- ]4[- ]Clause|4[- ]Clause BSD|Original BSD)(?: License)?
BSD | bsd | BSD(?:[- ]style)? License
BSL-1.0 | boost | Boost Software License(?:,? (?:v\\.?|version)? ?1\\.0)?
BUSL-1.1 | business | Business Source License(?: 1\\.1)?
CC0-1.0 | cc0 | CC0(?:[- ]1\\.0)?(?: Universal)?
CC-BY-4.0 | cc | CC[- ]BY(?:[- ]4\\.0)?
CC-BY-NC-4.0 | cc | CC[- ]BY[- ]NC(?:[- ]4\\.0)?
CC-BY-NC-ND-4.0 | cc | CC[- ]BY[- ]NC[- ]ND(?:[- ]4\\.0)?
CC-BY-NC-SA-4.0 | cc | CC[- ]BY[- ]NC[- ]SA(?:[- ]4\\.0)?
CC-BY-ND-4.0 | cc | CC[- ]BY[- ]ND(?:[- ]4\\.0)?
CC-BY-SA-4.0 | cc | CC[- ]BY[- ]SA(?:[- ]4\\.0)?
CC-BY-4.0 | creative | Creative Commons Attribution(?: 4\\.0)?(?: International)?(?: License)?
CC-BY-NC-4.0 | creative | Creative Commons Attribution[- ]Non-?Commercial(?: 4\\.0)?(?: International)?(?: License)?
CC-BY-SA-4.0 | creative | Creative Commons Attribution[- ]Share-?Alike(?: 4\\.0)?(?: International)?(?: License)?
CDDL-1.0 | common | Common Development and Distribution License(?:,? (?:v\\.?|version)? ?1\\.0)?
CPL-1.0 | common | Common Public License(?:,? (?:v\\.?|version)? ?1\\.0)?
ECL-2.0 | educational | Educational Community License(?:,? (?:v\\.?|version)? ?2\\.0)?
EPL-1.0 | eclipse | Eclipse Public License(?:,? |[- ]+)(?:v|version )? ?1\\.0
EPL-2.0 | eclipse | Eclipse Public License(?:(?:,? |[- ]+)(?:v|version )? ?2\\.0)?
EUPL-1.2 | european | European Union Public Licen[cs]e(?:,? (?:v\\.?|version)? ?1\\.2)?
GFDL-1.3 | documentation | (?:GNU )?Free Documentation License(?:,? (?:v\\.?|version) ?1\\.3)?
GPL-2.0 | general | (?:GNU )?General Public License,? (?:v\\.?|version) ?2(?:\\.0)?
GPL-3.0 | general | (?:GNU )?General Public License,? (?:v\\.?|version) ?3(?:\\.0)?
GPL | general | (?:GNU )?General Public License
GPL-2.0 | gpl | (?:GNU )?GPL[- ]?(?:v|version )?2(?:\\.0)?
GPL-3.0 | gpl | (?:GNU )?GPL[- ]?(?:v|version )?3(?:\\.0)?
ISC | isc | ISC License
LGPL-2.1 | lesser | (?:GNU )?Lesser General Public License,? (?:v\\.?|version) ?2\\.1
LGPL-3.0 | lesser | (?:GNU )?Lesser General Public License(?:,? (?:v\\.?|version) ?3)?
LGPL-2.0 | library | (?:GNU )?Library General Public License(?:,? (?:v\\.?|version) ?2)?
LPPL-1.3c | latex | LaTeX Project Public License(?:,? (?:v\\.?|version)? ?1\\.3c?)?
MIT | mit | MIT(?:[- ]style)? License
MIT | expat | Expat(?:[- ]style)? License
MIT-0 | mit | MIT No Attribution(?: License)?
MPL-1.1 | mozilla | Mozilla Public License,? (?:v\\.?|version)? ?1\\.1
MPL-2.0 | mozilla | Mozilla Public License(?:,? (?:v\\.?|version)? ?2\\.0)?
MS-PL | microsoft | Microsoft Public License
NCSA | ncsa | (?:University of Illinois/)?NCSA Open Source License
ODbL-1.0 | open | (?:Open Data Commons )?Open Database License(?:,? (?:v\\.?|version)? ?1\\.0)?
OFL-1.1 | sil | SIL Open Font License(?:,? (?:v\\.?|version)? ?1\\.1)?
OpenSSL | openssl | OpenSSL License
OSL-3.0 | open | Open Software License(?:,? (?:v\\.?|version)? ?3\\.0)?
PHP-3.01 | php | PHP License(?:,? (?:v\\.?|version)? ?3\\.01)?
PostgreSQL | postgresql | PostgreSQL License
Python-2.0 | python | Python(?: Software Foundation)? License(?:,? (?:v\\.?|version)? ?2)?
Python-2.0 | psf | PSF License(?:,? (?:v\\.?|version)? ?2)?
SSPL-1.0 | server | Server Side Public License(?:,? (?:v\\.?|version)? ?1)?
Unlicense | unlicense | (?:The )?Unlicense
UPL-1.0 | universal | Universal Permissive License(?:,? (?:v\\.?|version)? ?1\\.0)?
Vim | vim | Vim License
WTFPL | wtfpl | WTFPL
Zlib | zlib | zlib(?:/libpng)? License
ZPL-2.1 | zope | Zope Public License(?:,? (?:v\\.?|version)? ?2\\.1)?
Proprietary | rights | All rights reserved
Public-Domain | domain | (?:released into |dedicated to |in )the public domain
"""

#: Ways to refer to a licence by priority: score, keyword of its own if any, text around {}.
REFERENCES = [
    (1.0, "spdx", "SPDX-License-Identifier: {}"),
    (1.0, None, "(?:Licensed|Released|Distributed|Published|Available|Provided) under (?:the )?(?:terms of )?(?:the )?{}"),
    (0.9, None, "(?:subject to|governed by|covered by|see) (?:the )?(?:terms of )?(?:the )?{}"),
    (0.6, None, "{}"),
]

#: SPDX identifier, keyword, and wording of the licence itself, where ... stands for any text between.
#: Of wordings that start alike, the longest counts.
TEXTS = """
MIT | hereby | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
MIT-0 | hereby | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files...to whom the Software is furnished to do so\\.
NCSA | hereby | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files \\(the .Software.\\), to deal with the Software without restriction
BSL-1.0 | hereby | Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation
ISC | hereby | Permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice
0BSD | hereby | Permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted
PostgreSQL | hereby | Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted
UPL-1.0 | hereby | permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data
BSD-4-Clause | redistribution | Redistribution and use in source and binary forms, with or without modification, are permitted...advertising materials mentioning features or use of this software...to endorse or promote products
BSD-3-Clause | redistribution | Redistribution and use in source and binary forms, with or without modification, are permitted...to endorse or promote products
BSD-2-Clause | redistribution | Redistribution and use in source and binary forms, with or without modification, are permitted
Apache-2.0 | reproduction | TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
Zlib | damages | In no event will the authors be held liable for any damages arising from the use of this software
Unlicense | unencumbered | This is free and unencumbered software released into the public domain
WTFPL | fuck | do what the fuck you want to
CC0-1.0 | deed | The person who associated a work with this deed has dedicated the work to the public domain
OFL-1.1 | font | The goals of the Open Font License \\(OFL\\) are to stimulate worldwide development
"""

#: What stands between two words: blanks, also over the lines of a comment.
_GAP = r"[\s*#/]+"
#: What a text needs for any rule to match.
_GATE = ("(?i)licen[cs]e|spdx|gpl|apache|bsd|cc0|cc[- ]by|creative commons|public domain|rights reserved|mit no|wtfpl"
         "|hereby granted|redistribution and use|use, reproduction|liable for|the fuck").replace("[- ]", r"[-\s*#/]").replace(" ", _GAP)

#: Phrases of words in a row, counted wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: A word: ASCII letters and digits, and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_EDGE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def _pattern(words: str) -> str:
    """``words`` as a pattern of whole words, with any gap for each blank and perhaps one for ' ?'."""
    gaps = words.replace("[- ]", r"[-\s*#/]").replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)
    return f"(?i)(?<!{_EDGE}){gaps}(?!{_EDGE})"


def rules() -> list[tuple[str, str, str, float, int]]:
    """All signature rules: label, keyword, pattern, score, and priority (0 first)."""
    found = []
    for score, own, around in REFERENCES:
        for line in LICENSES.strip().splitlines():
            label, keyword, name = (x.strip() for x in line.split(" | "))
            name = f"(?:{label}|{name})" if own else name
            found.append((label.lower(), own or keyword, _pattern(around.replace("{}", name)), score, len(found)))
    for line in TEXTS.strip().splitlines():
        label, keyword, wording = (x.strip() for x in line.split(" | "))
        found.append((label.lower(), keyword, _pattern(wording.replace("...", r"[\s\S]{1,2000}?")), 1.0, len(found)))
    return found


def _detections(text: Column, lowered: Column) -> Column:
    """Places of all rules in ``text``: start, minus the end, priority, label and score."""
    names = ["label", "keyword", "pattern", "score", "rank"]
    table = F.from_json(F.lit(json.dumps([dict(zip(names, rule)) for rule in rules()])),
                        "array<struct<label:string,keyword:string,pattern:string,score:double,rank:int>>")

    def places(rule: Column) -> Column:
        parts = F.split(text, rule["pattern"], -1)
        hits = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        empty = F.expr("cast(array() as array<struct<start:int,back:int,rank:int,label:string,score:double>>)")

        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["part"])
            end = start + F.length(pair["hit"])
            place = F.struct(start.alias("start"), (-end).alias("back"), rule["rank"].alias("rank"),
                             rule["label"].alias("label"), rule["score"].alias("score"))
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(place)).alias("found"))

        pairs = F.zip_with(F.slice(parts, 1, F.size(hits)), hits,
                           lambda part, hit: F.struct(part.alias("part"), hit.alias("hit")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda x: x["found"])

    tried = F.filter(table, lambda r: F.contains(lowered, r["keyword"]) & F.rlike(text, r["pattern"]))
    return F.flatten(F.transform(tried, places))


def _starts(phrase: str) -> Column:
    """Places in the array ``words`` where the phrase's words stand in a row, from 0."""
    parts = phrase.split()
    ends = F.transform("words", lambda word, i: F.when(word == parts[-1], i - (len(parts) - 1)))
    return F.filter(F.filter(ends, lambda i: i >= 0), lambda i: F.array_join(
        F.slice("words", i + 1, F.lit(len(parts))), " ") == phrase)


def detect(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every whole text, one row per row of ``docs``.

    n_words counts the words; n_base all places of the phrases in ``PHRASES``, with the first
    and last word they start at (null without one) and their labels in base_labels. ``labels``
    adds those of the signature rules; ``detections`` has their places, label and score, and
    ``score`` the best of them (0 without any). A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.when(F.lower("text").contains("license"),
                   F.transform(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.lower))
    rows = rows.withColumn("words", words).withColumn(
        "found", F.when(F.rlike("text", F.lit(_GATE)), _detections(F.col("text"), F.lower("text"))))
    places = [(_starts(phrase), label) for phrase, label in PHRASES.items()]
    rows = rows.withColumn("starts", F.concat(*[at for at, _ in places]))
    base = F.array_compact(F.array(*[F.when(F.size(at) > 0, F.lit(label)) for at, label in places]))
    # Sorted by start, longest first, then priority: what ends within an earlier place is inside it.
    kept = F.expr("""aggregate(array_sort(found), struct(0 as end, slice(found, 1, 0) as kept),
        (done, x) -> if(-x.back > done.end, struct(-x.back as end, concat(done.kept, array(x)) as kept), done),
        done -> done.kept)""")
    rows = rows.withColumn("base", base).withColumn("detections", kept)
    some = F.size("starts") > 0
    return rows.select(
        "doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(some, F.size("starts")).otherwise(0).cast("long").alias("n_base"),
        F.when(some, F.array_min("starts")).cast("long").alias("first_word"),
        F.when(some, F.array_max("starts")).cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce(
            F.col("detections.label"), F.expr("cast(array() as array<string>)")))), ",").alias("labels"),
        F.greatest(F.when(some, 0.5).otherwise(0.0), F.coalesce(F.array_max("detections.score"), F.lit(0.0))).alias("score"),
        "detections")
