"""Personal data: the fixed kinds against Python's expressions, secrets by their effect.

All addresses, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from epiframe.llm.personal_data import KINDS, personal_data, redacted, written

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> str:
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{KINDS[i]}:{a}:{b}" for a, i, b in sorted(found))


HARD = [
    "\U0001f600 mail a.b@c.d.e.f, x@y@z.com a@b.c@d.e and @@a@b", "1.2.3.4 999.1.1.1.1 1.2.3.4.5.6.7.8 01.002.0003.4 256.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000000000000", "+1 (555) 010-9999 +12 +1234567890123456 ++4420 7946 0958.",
    "a@" * 500 + "b.c", "1." * 500, "+1 (" * 300 + "5", "a" * 100_000 + "@", "9" * 100_000, "x@y.z" * 400, None, "", "4242424242424242+15550109999",
]


def test_fixed_kinds(documents, make, odd, clashing):
    for docs in (documents, make(HARD), clashing(odd, "base", "spans", "kind")):
        rows = personal_data(docs).select("text", written(F.col("base")).alias("base"), written(F.col("spans")).alias("all")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r["base"] == plain_spans(r["text"]), (r["text"] or "")[:200]
            assert set(filter(None, r["base"].split(","))) <= set(r["all"].split(","))


def test_secrets_are_told_from_other_strings(make):
    keys = [f"the api_key = sk_live_{i:02d}aB3dE5fG7hJ9kL1mN ends here" for i in range(20)] + [f"token AKIA{i:02d}QWERTYUIOP1234 ends" for i in range(20)]
    plain = [f"order number 20240101{i:010d} was shipped with section-12-of-the-handbook-{i}" for i in range(40)]
    found = personal_data(make(keys + plain)).select("text", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    for r in found:
        assert ("[SECRET]" in r["clean"]) == (r["text"] in keys), r


def test_every_secret_and_further_kinds(make):
    # all keys, names and numbers here are made up for the test
    long_token = "ghp_" + "aB3dE5fG7h" * 30
    texts = {
        f"the key {long_token} ends": "the key [SECRET] ends",
        "aws_secret_access_key = wJa1rXUtnF3MI/K7MDENG/bPxRf1CYzz+MPL3K3Y.": "aws_secret_access_key = [SECRET].",
        "secret = hunter2": "secret = [SECRET]",
        'password: "correct horse battery" and more': 'password: "[SECRET]" and more',
        "the secret garden is open": None,
        "Dear Mrs. Ada Example, thank you": "Dear Mrs. [NAME], thank you",
        "I live at 12 Sample Street and work": "I live at [ADDRESS] and work",
        "Musterstra\u00dfe 5, 12345 Musterstadt": "[ADDRESS]",
        "pay to GB82 WEST 1234 5698 7654 32 now": "pay to [ACCOUNT] now",
        "pay to GB83 WEST 1234 5698 7654 32 now": None,
        "account number: 12345678": "account number: [ACCOUNT]",
        "her number 123-45-6789 was": "her number [IDENTITY] was",
    }
    rows = personal_data(make(list(texts))).select("text", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert {r["text"]: r["clean"] for r in rows} == {text: clean or text for text, clean in texts.items()}


def test_redaction_and_no_rows(make, empty):
    rows = personal_data(make(["write to me@example.org or +1 555 010 9999!", "nothing", None])).orderBy("doc_id").select(redacted(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in rows] == ["write to [EMAIL] or [PHONE]!", "nothing", None]
    assert personal_data(empty).collect() == []


def test_texts_full_of_matches(make):
    # addresses and keys made up for the test
    mails = " ".join(f"u{i}@example.org key{i:05d}aB3dE5fG7h, " for i in range(20_000))
    values = 'password="' + '" and token = "'.join(f"word {i}" for i in range(20_000)) + '"'
    rows = personal_data(make([mails, values])).select("text", written(F.col("base")).alias("base"), F.size("spans").alias("n"), redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    found = {r["text"]: r for r in rows}
    assert found[mails]["base"] == plain_spans(mails)
    assert found[mails]["clean"].count("[EMAIL]") == 20_000 and "@" not in found[mails]["clean"]
    assert found[values]["n"] == 20_000
    assert found[values]["clean"] == 'password="' + '" and token = "'.join(["[SECRET]"] * 20_000) + '"'
