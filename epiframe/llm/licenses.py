"""License notices found by ordered signature rules.

A text is read as its lower-case words with one space between them. Each rule
is a regular expression over that form with a keyword that must occur before
the expression is tried. Where detections overlap, one that lies inside
another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.spans import match_spans
from epiframe.sources.tables import read_table

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses: label, keyword (it begins a word), and the names it goes by after punctuation is dropped.
LICENSES = r"""
afl-3.0       | academic free                | academic free license( version| v)?( v?3)?( 0)?
afl-3.0       | afl                          | afl( ?v(ersion)?)? ?3( 0)?
agpl-3.0      | affero                       | (gnu )?affero (general public|gpl)( license)?( version| v)?( v?3)?( 0)?
agpl-3.0      | agpl                         | (gnu )?agpl( ?v(ersion)?)? ?3( 0)?
apache-1.1    | apache                       | apache (software )?license( version)? 1 1
apache-2.0    | apache                       | apache( software)?( license)?( version| v)? v?2( 0)?
apsl-2.0      | apple public                 | apple public source license( version)?( 2)?( 0)?
artistic-1.0  | artistic license             | artistic license( version)? 1( 0)?
artistic-2.0  | artistic license             | artistic license( version)? 2( 0)?
bsd-0-clause  | clause bsd                   | (zero|0) clause bsd
bsd-2-clause  | bsd                          | bsd (2|two) clause
bsd-2-clause  | simplified bsd               | simplified bsd
bsd-2-clause  | freebsd                      | freebsd license
bsd-3-clause  | bsd                          | (bsd (3|three) clause|(new|modified|revised) bsd)
bsd-4-clause  | bsd                          | (bsd (4|four) clause|original bsd)
bsl-1.0       | boost software               | boost software license( version)?( 1)?( 0)?
busl-1.1      | business source              | business source license( version)?( 1)?( 1)?
busl-1.1      | busl                         | busl( ?v(ersion)?)? ?1 1
cc-by-2.0     | cc by                        | cc by 2( 0)?
cc-by-2.0     | creative commons attribution | creative commons attribution 2( 0)?
cc-by-3.0     | cc by                        | cc by 3( 0)?
cc-by-4.0     | cc by                        | cc by 4( 0)?
cc-by-4.0     | creative commons attribution | creative commons attribution 4( 0)?( international)?
cc-by-nc      | cc by                        | cc by nc( [1-4]( 0)?)?
cc-by-nc      | attribution non              | attribution non ?commercial( [1-4]( 0)?)?
cc-by-nc-nd   | cc by                        | cc by nc nd( [1-4]( 0)?)?
cc-by-nc-sa   | cc by                        | cc by nc sa( [1-4]( 0)?)?
cc-by-nd      | cc by                        | cc by nd( [1-4]( 0)?)?
cc-by-sa      | cc by                        | cc by sa( [1-4]( 0)?)?
cc-by-sa      | attribution share            | attribution share ?alike( [1-4]( 0)?)?
cc0-1.0       | cc0                          | (creative commons )?cc0( 1)?( 0)?( universal)?
cddl-1.0      | cddl                         | cddl( version)?( 1)?( 0)?
cddl-1.0      | common development           | common development and distribution license
cecill-2.1    | cecill                       | cecill( version)?( 2)?( 1)?
cpl-1.0       | common public                | common public license( version)?( 1)?( 0)?
ecl-2.0       | educational community        | educational community license( version)?( 2)?( 0)?
epl-1.0       | eclipse public               | eclipse public license( version| v)? v?1( 0)?
epl-1.0       | epl                          | epl( ?v(ersion)?)? ?1( 0)?
epl-2.0       | eclipse public               | eclipse public license( version| v)? v?2( 0)?
epl-2.0       | epl                          | epl( ?v(ersion)?)? ?2( 0)?
eupl-1.2      | european union public        | european union public licen[cs]e( version| v)?( v?1)?( 2)?
eupl-1.2      | eupl                         | eupl( ?v(ersion)?)? ?1 2
gfdl-1.3      | free documentation           | (gnu )?free documentation license( version)?( 1)?( [1-3])?
gfdl-1.3      | gfdl                         | gfdl( ?v(ersion)?)? ?1( [1-3])?
gpl-2.0       | gpl                          | (gnu )?gpl( ?v(ersion)?)? ?2( 0)?
gpl-2.0       | general public license       | (gnu )?general public license( version| v)? v?2( 0)?
gpl-3.0       | gpl                          | (gnu )?gpl( ?v(ersion)?)? ?3( 0)?
gpl-3.0       | general public license       | (gnu )?general public license( version| v)? v?3( 0)?
isc           | isc licen                    | isc licen[cs]e
lgpl-2.1      | lesser general               | (gnu )?lesser general public license( version| v)? v?2( 1)?
lgpl-2.1      | lgpl                         | lgpl( ?v(ersion)?)? ?2( 1)?
lgpl-3.0      | lesser general               | (gnu )?lesser general public license( version| v)? v?3( 0)?
lgpl-3.0      | lgpl                         | lgpl( ?v(ersion)?)? ?3( 0)?
lppl-1.3c     | latex project                | latex project public license( version)?( 1)?( 3c?)?
lppl-1.3c     | lppl                         | lppl( ?v(ersion)?)? ?1 3c?
mit           | mit licen                    | mit licen[cs]e
mit           | expat licen                  | expat licen[cs]e
mpl-1.1       | mozilla public               | mozilla public license( version| v)? v?1( [01])?
mpl-1.1       | mpl                          | mpl( ?v(ersion)?)? ?1 1
mpl-2.0       | mozilla public               | mozilla public license( version| v)? v?2( 0)?
mpl-2.0       | mpl                          | mpl( ?v(ersion)?)? ?2( 0)?
ms-pl         | microsoft public             | microsoft public license
ms-rl         | microsoft reciprocal         | microsoft reciprocal license
ncsa          | university of illinois       | university of illinois( ncsa)? open source license
odbl-1.0      | database license             | open (data commons open )?database license( version| v)?( v?1)?( 0)?
odbl-1.0      | odbl                         | odbl( ?v)?( ?1)?( 0)?
ofl-1.1       | open font                    | (sil )?open font license( version)?( 1)?( 1)?
ofl-1.1       | ofl                          | ofl( ?v(ersion)?)? ?1 1
osl-3.0       | open software                | open software license( version| v)?( v?3)?( 0)?
osl-3.0       | osl                          | osl( ?v(ersion)?)? ?3( 0)?
postgresql    | postgresql license           | postgresql license
public-domain | public domain                | (in|to) the public domain
python-2.0    | python software foundation   | python software foundation license( version)?( 2)?( 0)?
python-2.0    | psf license                  | psf license( version)?( 2)?( 0)?
sspl-1.0      | server side public           | server side public license( version)?( 1)?
sspl-1.0      | sspl                         | sspl( ?v(ersion)?)? ?1( 0)?
unlicense     | unlicense                    | (the )?unlicense
upl-1.0       | universal permissive         | universal permissive license( version| v)?( v?1)?( 0)?
upl-1.0       | upl                          | upl( ?v(ersion)?)? ?1 0
wtfpl         | wtfpl                        | wtfpl
zlib          | zlib licen                   | zlib licen[cs]e
zpl-2.1       | zope public                  | zope public license( version)?( 2)?( 1)?
"""

# Ways to state a license around its name, from the strongest: priority and expression.
STATEMENTS = (
    (4, "spdx license identifier(?= {} )"),  # ends before the name, so that no name hides the next ones
    (3, "(?:licen[cs]ed|released|distributed|available|redistributed) under(?: the)?(?: terms of(?: the)?)? {}"),
    (2, "(?:subject to|governed by|see|under)(?: the)?(?: terms of(?: the)?)? {}"),
    (1, "{}"),
)
TOP_PRIORITY = 4

# Names that are too short to mean a license unless something is said to be under it.
SHORT_NAMES = {
    "mit": "mit", "isc": "isc", "zlib": "zlib", "bsd": "bsd", "expat": "mit", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl",
    "epl": "epl", "ofl": "ofl", "psf": "python-2.0", "apache": "apache", "eupl": "eupl",
}

# Short names of the SPDX list; those of LICENSES are read as well.
SPDX_NAMES = """
0BSD AAL AFL-2.1 AGPL-1.0 APL-1.0 Artistic-1.0-Perl BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause-Patent BSD-3-Clause-Clear BSD-3-Clause-LBNL
bzip2-1.0.6 CAL-1.0 CC-BY-1.0 CC-BY-2.5 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-2.0 CECILL-B CECILL-C
CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 curl ECL-1.0 EFL-2.0 EUPL-1.1 FTL GFDL-1.1 GFDL-1.2 GPL-1.0 HPND ICU IJG ImageMagick
IPL-1.0 JSON LGPL-2.0 Libpng libpng-2.0 libtiff LPPL-1.3a MirOS MIT-0 MPL-1.0 MulanPSL-1.0 MulanPSL-2.0 NAIST-2003 NCSA Nokia ODC-By-1.0
OFL-1.0 OLDAP-2.8 OpenSSL OSL-2.1 PDDL-1.0 PHP-3.0 PHP-3.01 PSF-2.0 QPL-1.0 Ruby SGI-B-2.0 SISSL Sleepycat TCL Unicode-3.0 Unicode-DFS-2016
Vim W3C X11 Xnet ZPL-2.0 zlib-acknowledgement
"""


def _before_next(words: str) -> str:
    """Everything up to the next place of ``words``, or to the end."""
    return f"(?:(?!{words}).)*?"


# Sentences of the licenses themselves: label, keyword and expression. The clauses of a
# BSD text are looked for up to the next such text.
_CLAUSES = _before_next("redistribution and use in source and binary forms")
_BSD = "redistribution and use in source and binary forms(?: with or without modification)? are permitted"
_GRANT = "permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose with or without fee is hereby granted"
_FREE = "general public license as published by the free software foundation (?:either )?version"
SENTENCES = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd-4-clause", "redistribution and use", _BSD + f"(?={_CLAUSES} all advertising materials mentioning )"),
    ("bsd-3-clause", "redistribution and use", _BSD + f"(?!{_CLAUSES} all advertising materials mentioning )(?={_CLAUSES} (?:neither the names? of|may not be used to endorse|may be used to endorse) )"),
    ("bsd-2-clause", "redistribution and use", _BSD + f"(?!{_CLAUSES} (?:all advertising materials mentioning|neither the names? of|may not be used to endorse|may be used to endorse) )"),
    ("isc", "permission to use copy", _GRANT + " provided that"),
    ("bsd-0-clause", "permission to use copy", _GRANT + "(?! provided)"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "general public license", f"(?<!lesser |affero |library ){_FREE} 2"),
    ("gpl-3.0", "general public license", f"(?<!lesser |affero |library ){_FREE} 3"),
    ("lgpl-2.1", "lesser general", f"lesser {_FREE} 2 1"),
    ("lgpl-3.0", "lesser general", f"lesser {_FREE} 3"),
    ("agpl-3.0", "affero", f"affero {_FREE} 3"),
    ("zlib", "this software is provided as is", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "this is free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck", "do what the fuck you want to public license"),
    ("cc0-1.0", "to the extent possible under law", f"to the extent possible under law{_before_next('to the extent possible under law')} waived all copyright"),
)


SPDX = "spdx license identifier"


def stems() -> str:
    """Expression that finds every text in which a phrase or a rule's keyword occurs."""
    by_letter: dict[str, set[str]] = {}
    for words in {*PHRASES, *(rule[2] for rule in signature_rules())}:
        by_letter.setdefault(words[0], set()).add(words[1:].replace(" ", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    return r"(?i)(?<![0-9A-Za-z])(?:" + "|".join(f"{first}(?:{'|'.join(sorted(rest))})" for first, rest in sorted(by_letter.items())) + ")"


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules as ``(label, priority, keyword, expression)``."""
    rules = []
    for line in LICENSES.strip().splitlines():
        label, keyword, names = (part.strip() for part in line.split("|", 2))
        for priority, statement in STATEMENTS:
            name = names.replace("(", "(?:")
            rules.append((label, priority, keyword, f"(?<= ){statement.format(f'(?:{name})')}(?= )"))
    for name, label in SHORT_NAMES.items():
        for lead in ("under", "under the", "under the terms of the"):
            rules.append((label, 3, f"{lead} {name}", f"(?<= )(?:licen[cs]ed|released|(?:re)?distributed|available|published) {lead} {name}(?= )(?! v?[0-9])"))
    rules += [(label, 3, keyword, f"(?<= ){sentence}(?= )") for label, keyword, sentence in SENTENCES]
    # all names in an expression such as "MIT OR (Apache-2.0 AND ISC)" count, so the match ends before them
    names = {label: label.replace("-", " ").replace(".", " ") for label in {line.split("|")[0].strip() for line in LICENSES.strip().splitlines()} | {x.lower() for x in SPDX_NAMES.split()}}
    version = lambda label: "(?: [1-4] [05])?" if label.startswith("cc-by") and label[-1].isalpha() else ""
    known = "|".join(sorted(name + version(label) for label, name in names.items()))
    others = f"(?:(?:{known}|licenseref(?: [0-9a-z]+)+?)(?: only| or later)?(?: with(?: [0-9a-z]+)+? exception(?: [0-9]+)*)? (?:or|and) )*?"
    for label, name in sorted(names.items()):
        rules.append(("bsd-0-clause" if label == "0bsd" else label, TOP_PRIORITY, SPDX, f"(?<= ){SPDX}(?= {others}{name}{version(label)}(?: only| or later)? (?![0-9] |clause |patent |clear |acknowledgement ))"))
    return rules


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license notices in every whole text.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of the fixed
    phrases), ``first_word`` and ``last_word`` (the first and last of these,
    counted in words from 0, NULL if none), ``base_labels``, ``labels``
    (those and the labels of the rules), ``score`` (0 without a notice, 1
    for the strongest statement) and ``detections`` (label, priority, and
    place in the lower-case words). A NULL or empty text has no words and
    no labels. Rows are independent; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # only texts with one of the keywords are read word by word
    gated = F.when(text.rlike(stems()), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    read = docs.select(F.col(id_col), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), gated.alias("_raw")).withColumn(
        "_line", F.when(F.size("_raw") > 0, F.translate(F.concat(F.lit(" "), F.array_join("_raw", " "), F.lit(" ")), upper, lower))
    )
    line = F.col("_line")

    def words_before(place: Column) -> Column:
        head = F.substring(line, F.lit(1), place)
        return F.length(head) - F.length(F.replace(head, F.lit(" "), F.lit(""))) - 1

    phrases = F.lit("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")
    places = F.when(line.rlike("|".join(PHRASES)), match_spans(line, phrases))
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("label", "priority", "keyword", "expression"), r))) for r in signature_rules()))
    asked = F.filter(rules, lambda r: F.contains(line, r["keyword"]))
    found = F.flatten(F.transform(asked, lambda r: F.transform(
        match_spans(line, r["expression"]),
        lambda m: F.struct(r["label"].alias("label"), r["priority"].alias("priority"), m["start"].alias("start"), m["end"].alias("end")),
    )))

    def beaten(x: Column, y: Column) -> Column:
        inside = (y["start"] <= x["start"]) & (x["end"] <= y["end"])
        longer = (y["end"] - y["start"] > x["end"] - x["start"]) | (y["priority"] > x["priority"])
        return inside & longer & (y["priority"] >= x["priority"])

    all_found = F.array_distinct(F.col("_found"))
    kept = F.filter(all_found, lambda x: ~F.exists(F.col("_found"), lambda y: beaten(x, y)))
    names = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.array_sort(F.array_distinct(F.transform("_places", lambda m: names[m["match"]])))
    empty = F.array().cast("array<string>")
    detected = read.withColumns({"_places": places, "_found": F.when(line.isNotNull(), found)}).withColumn("detections", kept)
    strongest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])) / TOP_PRIORITY, F.lit(0.0))
    return detected.withColumn("_base", F.coalesce(base, empty)).select(
        id_col,
        "n_words",
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_base"),
        F.when(F.size("_places") > 0, words_before(F.element_at("_places", 1)["start"])).cast("long").alias("first_word"),
        F.when(F.size("_places") > 0, words_before(F.element_at("_places", -1)["start"])).cast("long").alias("last_word"),
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", F.coalesce(F.transform("detections", lambda d: d["label"]), empty))), ",").alias("labels"),
        F.greatest(strongest, F.when(F.size("_base") > 0, F.lit(0.5)).otherwise(0.0)).alias("score"),
        "detections",
    )


def run_license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of each of ``documents``."""
    return license_notices(read_table(spark, sf_dir, "documents")).drop("detections")
