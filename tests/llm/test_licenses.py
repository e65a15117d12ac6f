"""License notices: fixed phrases against a loop over words, and chosen rules."""

from __future__ import annotations

import re

from epiframe.llm.licenses import PHRASES, license_notices


def plain_phrases(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_fixed_phrases(documents, odd, make, clashing):
    hard = ["CC-BY cc by", "cc by", "xcc by", "All rights, reserved. ALL\nRIGHTS\tRESERVED all rights all rights reserved", "general public licenses", "écc by cc byé", "cc by", "GNU_General+Public/License"]
    for docs in (documents, clashing(odd, "labels", "score"), make(hard)):
        want = sorted((str(r["doc_id"]), *map(str, plain_phrases(r["text"]))) for r in docs.collect())
        got = sorted((str(r["doc_id"]), *(str(r[c]) for c in ("n_words", "n_base", "first_word", "last_word", "base_labels"))) for r in license_notices(docs).collect())
        assert got == want


def test_rules_and_overlaps(make, empty):
    texts = [
        "Licensed under the Apache License, Version 2.0 (the License)", "under the terms of the GNU General Public License v3.0.",
        "GNU Lesser General Public License version 2.1", "SPDX-License-Identifier: MIT License", "This is CC BY-SA 4.0 text",
        "apache is a people and the public was there", "BSD 3-Clause", "dedicated to the public domain",
    ]
    rows = license_notices(make(texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["apache-2.0", "gpl,gpl-3.0", "gpl,lgpl-2.1", "mit", "cc-by,cc-by-sa", "", "bsd-3-clause", "public-domain"]
    assert rows[3]["score"] == 1.0 and rows[5]["score"] == 0.0
    assert license_notices(empty).collect() == []


def test_short_names_and_license_texts(make):
    forms = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    texts = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3.0",
        "// SPDX-License-Identifier: MIT OR Apache-2.0 */": "apache-2.0,mit", "SPDX-License-Identifier: MIT-0": "mit-0",
        "Released under MIT": "mit", "Licensed under AGPLv3": "agpl-3.0", "Attribution-ShareAlike 4.0": "cc-by-sa", "komm mit uns": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the": "mit",
        f"{forms} the following conditions are met": "bsd-2-clause",
        f"{forms} conditions are met. Neither the name of the holder nor": "bsd-3-clause",
    }
    assert {r["doc_id"]: r["labels"] for r in license_notices(make(list(texts))).collect()} == dict(enumerate(texts.values(), 1))


def test_expressions_of_any_length(make):
    """Every name in an expression counts, and prose after it does not."""
    names = ["MIT", "Apache-2.0", "ISC", "MPL-2.0", "Zlib", "BSD-3-Clause", "EPL-2.0", "0BSD", "BSL-1.0", "Ruby"]
    texts = {
        "SPDX-License-Identifier: " + " OR ".join(names): "apache-2.0,bsd-0-clause,bsd-3-clause,bsl-1.0,epl-2.0,isc,mit,mpl-2.0,ruby,zlib",
        "SPDX-License-Identifier: MIT works with Python and Ruby": "mit",
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) AND (ISC OR LicenseRef-own-terms OR X11)": "gpl-2.0,isc,x11",
    }
    assert {r["doc_id"]: r["labels"] for r in license_notices(make(list(texts))).collect()} == dict(enumerate(texts.values(), 1))


def test_clauses_far_behind_their_grant(make):
    forms, far = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "some more terms " * 40_000
    texts = {
        f"{forms} {far} Neither the name of the holder nor": "bsd-3-clause",
        f"{forms} {far} all advertising materials mentioning features": "bsd-4-clause",
        f"{forms} {far}": "bsd-2-clause",
        f"{forms} this. {forms} that. Neither the name of the holder nor": "bsd-2-clause,bsd-3-clause",
    }
    assert {r["doc_id"]: r["labels"] for r in license_notices(make(list(texts))).collect()} == dict(enumerate(texts.values(), 1))
