"""Personal data and secrets, found by weak supervision.

Fixed patterns find e-mail addresses, network addresses, card and phone
numbers. Names with a title or an introduction, postal addresses, bank accounts
and identity numbers have patterns of their own. A value written after a word
such as ``password`` and an equals sign is a secret whatever it looks like.
Other strings that may be secrets are put to three
labelers that vote for, against or not at all: a format expression, a list of
known key prefixes, and the words just before. Expectation-maximisation over
the counts of vote patterns estimates how reliable each labeler is; the
resulting probabilities are the training labels of a classifier over each
span's own features, which decides. Everything runs on built-in functions;
all that leaves the tables is a fixed number of sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.spans import SPANS, cut, distinct_spans, match_spans, once, pieces, running
from epiframe.llm.storage import stored
from epiframe.sources.tables import read_table

# A match may begin inside a run of its first characters only where the last
# match ended, which keeps the search linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PLACES = "array<struct<start:int,kind:int,end:int>>"
KINDS = ("email", "ip", "card", "phone", "secret", "name", "address", "account", "identity")

# Strings long enough to be a key: of letters and digits, and those that other marks hold together.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
JOINED = r"(?<![A-Za-z0-9_/+.-])(?=[A-Za-z_/+.-]*+[0-9])[A-Za-z0-9_/+.-]{15,}[A-Za-z0-9_/+-]={0,2}"
FORMATS = r"^(?:[A-Z]{4}[0-9A-Z]{16}|(?=.*[a-f])[0-9a-f]{16,}|[a-z]{2,4}[_-](?:[a-z]{2,8}[_-])?[0-9A-Za-z]{16,})$"
# Letters of both cases and digits that alternate as they do in random strings only.
ALTERNATION = "[A-Z][a-z][A-Z]|[A-Za-z][0-9][A-Za-z]|[0-9][A-Za-z][0-9]"
# Prefixes that public services give their keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk_test_", "xoxb-", "xoxp-", "npm_", "ya29", "hf_", "eyJ")
SECRET_WORD = (
    r"(?:password|passwd|passphrase|pwd|token|secret|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?|authorization|bearer"
    r"|passwort|kennwort|contraseña|mot de passe)"
)
CONTEXT = rf"(?i){SECRET_WORD}\s*[=:]?\s*[\"']?$"
GIVEN = r"[\"']?(?:\s*+[=:]++>?\s*+(?:(?:bearer|basic)\s++)?|\s++(?:is|was|ist|es|est)\s++)"
VALUE_LEAD = rf"(?i){SECRET_WORD}(?:{GIVEN}|\s++)"
VALUE = rf"{VALUE_LEAD}(?:\"[^\"\n]++\"|'[^'\n]++'|[^\s\"'<>]*[^\s\"'<>.,;)])"
CONTEXT_CHARS = 48

# Further personal data, by what people write around it.
_NAME = r"\p{Lu}[\p{L}'’-]*+(?:\.?\x20(?:(?:van|von|de|der|den|la|del|di|da|le)\x20){0,2}\p{Lu}[\p{L}'’-]*+){0,3}"
NAME_LEAD = (
    r"(?<![\p{L}\p{N}])(?:(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Sr|Sra|Mme|Mlle)\.?|Herrn?|Frau|Señora?|Doña|Monsieur|Madame|Mademoiselle"
    r"|(?i:my name is|(?:full |first |last )?name:|mein name ist|ich heiße|me llamo|mi nombre es|je m['’]appelle|mon nom est))\x20"
)
NAME = NAME_LEAD + _NAME
_TOWN = r"(?:,?\x20(?:[A-Z]{1,2}-)?[0-9]{4,5}\x20\p{Lu}[\p{L}-]++|,\x20\p{Lu}[\p{L}-]++(?:\x20\p{Lu}[\p{L}-]++)?(?:,?\x20[A-Z]{2})?(?:,?\x20[0-9]{5}(?:-[0-9]{4})?)?)?"
ADDRESS = (
    r"(?<![\p{L}\p{N}])(?:[0-9]{1,5}[A-Za-z]?,?\x20(?:(?:[NSEW]\.?\x20)?(?:[\p{Lu}0-9][\p{L}0-9'.-]*+\x20){1,4}"
    r"(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Ct|Square|Sq|Terrace|Highway|Hwy|Parkway|Way)(?![\p{L}])\.?"
    r"|(?:bis\x20|ter\x20)?(?i:rue|avenue|boulevard|place|chemin|allée|quai|impasse)\x20(?:(?:de|du|des|la|le|les)\x20){0,2}(?:[dl]['’])?\p{Lu}[\p{L}'-]*+(?:\x20\p{Lu}[\p{L}'-]*+){0,3})"
    r"|(?<![\p{L}-])\p{Lu}[\p{L}-]*(?:straße|strasse|str\.|weg|platz|allee|gasse)\x20[0-9]{1,4}[a-z]?(?![\p{L}\p{N}])"
    r"|(?:Calle|Avenida|Avda\.|Plaza|Paseo|C/)\x20?(?:(?:de|del|la|las|los|el)\x20){0,2}\p{Lu}[\p{L}-]*+(?:\x20(?:(?:de|del|la|y)\x20){0,2}\p{Lu}[\p{L}-]*+){0,3},?\x20(?:n[º°.]\x20?)?[0-9]{1,4}(?![0-9])"
    r"|(?:P\.?\x20?O\.?\x20Box|Postfach|Apartado)\x20[0-9]++)" + _TOWN
)
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![A-Za-z0-9])"
ACCOUNT_LEAD = r"(?i)(?<![\p{L}])(?:account|acct|a/c|routing|sort code|kontonummer|konto|cuenta|compte)\.?(?:\x20(?:number|no|nr|num|n[º°])\.?)?\x20?[:#=]?\x20?#?"
ACCOUNT = ACCOUNT_LEAD + r"[0-9](?:[\x20-]?[0-9]){5,19}(?![0-9])"
IDENTITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LABELERS = ("by_format", "by_prefix", "by_context")


@dataclass(frozen=True)
class Labelers:
    """What expectation-maximisation starts from and when it ends: the share
    of true candidates, each labeler's chance to vote for a true and for a
    false one, and the number of rounds."""

    prior: float = 0.5
    true_vote: float = 0.8
    false_vote: float = 0.2
    rounds: int = 12


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _spans(text: Column, kind: str, pattern: str, gate: Column, valid) -> Column:
    """Spans of one kind: its matches that pass ``valid``; none without the gate."""
    found = F.when(gate, F.filter(match_spans(text, F.lit(pattern)), lambda m: valid(m["match"])))
    return F.coalesce(F.transform(found, lambda m: _span(kind, m)), _no_spans())


def _span(kind: str, m: Column) -> Column:
    return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"))


def _no_spans() -> Column:
    return F.array().cast(PLACES)


def base_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, by start and kind."""
    length = lambda m: F.length(_digits(m))
    return F.sort_array(F.concat(
        _spans(text, "email", EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        _spans(text, "ip", IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        _spans(text, "card", CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), lambda m: length(m).between(14, 19) & F.call_function("luhn_check", _digits(m))),
        _spans(text, "phone", PHONE, F.contains(text, F.lit("+")), lambda m: length(m).between(10, 15)),
    ))


def _iban(c: Column) -> Column:
    """Whether the check digits of an account number are right."""
    plain = F.replace(c, F.lit(" "), F.lit(""))
    marks = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    step = lambda rest, x: F.when(x.between("0", "9"), (rest * 10 + F.ascii(x) - 48) % 97).when(x != "", (rest * 100 + F.ascii(x) - 55) % 97).otherwise(rest)
    return F.aggregate(marks, F.lit(0), step) == 1


def further_spans(text: Column) -> Column:
    """Spans of names, postal addresses, bank accounts and identity numbers."""
    every = lambda m: F.lit(True)

    def after(kind: str, pattern: str, lead: str) -> Column:
        skip = lambda m: F.length(F.regexp_extract(m["match"], f"^(?:{lead})", 0))
        found = F.transform(match_spans(text, F.lit(pattern)), lambda m: _span(kind, {"start": m["start"] + skip(m), "end": m["end"]}))
        return F.coalesce(F.when(text.rlike(pattern), found), _no_spans())

    return F.concat(
        after("name", NAME, NAME_LEAD), _spans(text, "address", ADDRESS, text.rlike(ADDRESS), every),
        _spans(text, "account", IBAN, text.rlike(IBAN), _iban), after("account", ACCOUNT, ACCOUNT_LEAD),
        _spans(text, "identity", IDENTITY, text.rlike(IDENTITY), every),
    )


def _values(text: Column) -> Column:
    """Places of what follows a word for a secret, without the quotes around it."""

    def bare(m: Column) -> Column:
        lead = F.length(F.regexp_extract(m["match"], VALUE_LEAD, 0))
        rest = F.substring(m["match"], lead + 1, F.length(m["match"]))
        quote = F.when(rest.rlike("^[\"']"), 1).otherwise(0)
        return F.struct(
            (m["start"] + lead + quote).alias("start"), (m["end"] - quote).alias("end"), F.substring(rest, quote + 1, F.length(rest) - 2 * quote).alias("match")
        )

    return F.when(text.rlike(VALUE), F.transform(match_spans(text, F.lit(VALUE)), bare))


def _candidates(text: Column) -> Column:
    """Possible secrets with each labeler's vote (1, -1, or 0 for none) and their
    features; ``given`` ones are written as the value of a word for a secret."""

    def look(m: Column) -> Column:
        word, before = m["match"], m["before"]
        known = reduce(lambda a, b: a | b, (F.startswith(word, F.lit(p)) for p in KEY_PREFIXES))
        share = F.length(_digits(word)) / F.length(word)
        random = word.rlike("[a-z]") & word.rlike("[A-Z]") & (F.regexp_count(word, F.lit(ALTERNATION)) >= 3)
        telling = before.rlike("[=:>\"']\\s*$") | word.rlike("[^\\p{L}]")
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), m["end"].alias("end"),
            F.when(word.rlike(FORMATS) | random, 1).when((F.length(word) < 16) & word.rlike("[^\\p{L}]"), 0).otherwise(-1).alias("by_format"),
            F.when(known, 1).otherwise(0).alias("by_prefix"),
            F.when(before.rlike(CONTEXT) & telling, 1).when(before.rlike(r"[0-9]\W*$"), -1).otherwise(0).alias("by_context"),
            F.least(F.floor(F.length(word) / 8), F.lit(6)).cast("int").alias("length"),
            F.floor(share * 4).cast("int").alias("digits"),
            F.when(word.rlike("^[0-9]+$"), 0).when(word.rlike("^[0-9A-Z]+$"), 1).when(word.rlike("^[0-9a-f]+$"), 2).when(word.rlike("[_-]"), 3).when(word.rlike("^\\p{L}+$"), PLAIN).otherwise(4).alias("letters"),
            (before.rlike(f"(?i){SECRET_WORD}{GIVEN}[\"']?$") & telling & ~word.rlike(r"^[A-Za-z_][A-Za-z0-9_.]*+\(")).alias("given"),
        )

    joined = F.filter(match_spans(text, F.lit(JOINED)), lambda m: m["match"].rlike("[/+.=]"))
    none = F.array().cast(SPANS)
    places = F.concat(*(F.coalesce(x, none) for x in (F.when(text.rlike(CANDIDATE), match_spans(text, F.lit(CANDIDATE))), F.when(text.rlike(JOINED), joined), _values(text))))

    def with_context(found: Column) -> Column:
        before = lambda parts, m: cut(parts, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)), m["start"]).alias("before")
        seen = once(pieces(text), lambda parts: F.transform(found, lambda m: F.struct(*(m[c].alias(c) for c in ("start", "end", "match")), before(parts, m))))
        return F.when(F.size(found) > 0, F.transform(seen, look))

    return once(distinct_spans(places), with_context)


FEATURES = ("length", "digits", "letters")
PLAIN = 5  # letters alone: a secret only where it is given as one


def _reliabilities(patterns: DataFrame, start: Labelers) -> Column:
    """Probability that a vote pattern's candidates are true, as an expression."""
    prior = start.prior
    rates = {v: (start.true_vote, start.false_vote) for v in LABELERS}

    def posterior() -> Column:
        true, false = F.lit(prior), F.lit(1 - prior)
        for v, (a, b) in rates.items():
            true *= F.when(F.col(v) == 1, a).when(F.col(v) == -1, 1 - a).otherwise(1.0)
            false *= F.when(F.col(v) == 1, b).when(F.col(v) == -1, 1 - b).otherwise(1.0)
        return true / (true + false)

    for _ in range(start.rounds):
        p, n = posterior(), F.col("n")
        sums = [F.sum(n * p).alias("true"), F.sum(n * (1 - p)).alias("false")]
        for v in LABELERS:
            sums += [F.sum(F.when(F.col(v) == s, n * q)).alias(f"{v}{s}{t}") for s in (1, -1) for t, q in (("t", p), ("f", 1 - p))]
        got = patterns.agg(*sums).first().asDict()
        total = (got["true"] or 0) + (got["false"] or 0)
        if not total:
            break
        prior = min(max(got["true"] / total, 0.01), 0.99)
        # one vote either way beforehand keeps every rate off 0 and 1
        rate = lambda v, t: ((got[f"{v}1{t}"] or 0) + (1 + (t == "t"))) / ((got[f"{v}1{t}"] or 0) + (got[f"{v}-1{t}"] or 0) + 3)
        rates = {v: (rate(v, "t"), rate(v, "f")) for v in LABELERS}
    return posterior()


def _classifier(patterns: DataFrame, probability: Column):
    """Learn how features tell true spans; returns a function from span to log-odds."""
    weighed = patterns.select(*FEATURES, (F.col("n") * probability).alias("t"), (F.col("n") * (1 - probability)).alias("f"))
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in FEATURES))).alias("x")
    rows = weighed.select(pairs, "t", "f").groupBy("x.name", "x.value").agg(F.sum("t").alias("t"), F.sum("f").alias("f")).collect()
    true, false = (sum(r[k] for r in rows if r["name"] == FEATURES[0]) + 1 for k in "tf")
    odds = {(r["name"], r["value"]): ((r["t"] + 0.5) / (true + 0.5)) / ((r["f"] + 0.5) / (false + 0.5)) for r in rows}

    def score(span: Column) -> Column:
        total = F.log(F.lit(true / false))
        for (name, value), ratio in odds.items():
            total += F.when(span[name] == value, F.log(F.lit(ratio))).otherwise(0.0)
        return total

    return score


def personal_data(docs: DataFrame, text_col: str = "text", labelers: Labelers = Labelers()) -> DataFrame:
    """Find personal data and secrets in every whole text.

    Returns the columns of ``docs`` and
    ``base`` and ``spans``: arrays of ``(start, kind, end)`` in code points,
    by start, where ``kind`` counts through ``KINDS``. ``base`` holds what the
    fixed patterns find and ``spans`` also the further kinds, the secrets
    given as values, and those that the classifier accepts outside of the base. Columns of these names are replaced. A NULL or
    empty text has none; equal rows get equal results.
    """
    plain = docs.drop("base", "spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    votes = docs.select(F.explode(_candidates(text)).alias("c")).select("c.*")
    patterns = stored(votes.groupBy(*LABELERS, *FEATURES).agg(F.count("*").alias("n")), "votes")
    score = _classifier(patterns, _reliabilities(patterns, labelers))

    place = lambda c: F.struct(*(c[part].alias(part) for part in ("start", "kind", "end")))
    judged = F.filter("_candidates", lambda c: ~c["given"] & (c["letters"] != PLAIN) & (score(c) > 0))
    given = F.transform(F.filter("_candidates", lambda c: c["given"]), place)
    searched = plain.withColumns({"base": base_spans(text), "_candidates": F.coalesce(_candidates(text), F.array()), "_further": further_spans(text)})
    found = searched.withColumn("_found", F.concat(given, _apart(F.transform(judged, place), F.col("base")), "_further"))
    return found.select(*plain.columns, "base", F.sort_array(F.concat("base", _outermost(F.col("_found"), F.col("base")))).alias("spans"))


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that overlap none of ``base``."""
    # a span is looked at where it ends: all of the base that begins before is known there
    event = lambda at, known, x: F.struct(x[at].alias("at"), F.lit(known).alias("known"), x.alias("span"))
    events = F.concat(F.transform(spans, lambda x: event("end", 1, x)), F.transform(base, lambda x: event("start", 2, x)))

    def step(reach: Column, e: Column) -> tuple[Column, Column]:
        free = (e["known"] == 1) & (reach <= e["span"]["start"])
        return F.when(e["known"] == 2, F.greatest(reach, e["span"]["end"])).otherwise(reach), F.when(free, F.array(e["span"])).otherwise(_no_spans())

    return F.when(F.size(spans) > 0, running(F.sort_array(events), F.lit(0), PLACES, step)).otherwise(_no_spans())


def _outermost(spans: Column, base: Column) -> Column:
    """The different ``spans`` that lie neither in a wider one nor in one of ``base``."""
    # wider ones come first, and of equal ones that of the base
    event = lambda own, x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"), F.lit(own).alias("own"), x["kind"].alias("kind"))
    events = F.concat(F.transform(base, lambda x: event(0, x)), F.transform(spans, lambda x: event(1, x)))

    def step(state: Column, e: Column) -> tuple[Column, Column]:
        end, last = -e["back"], state["last"]
        twin = (last["start"] == e["start"]) & (last["back"] == e["back"]) & (last["kind"] != e["kind"])
        kept = (e["own"] == 1) & ((end > state["reach"]) | twin)
        after = F.struct(F.greatest(state["reach"], end).alias("reach"), F.when(kept, e).otherwise(last).alias("last"))
        return after, F.when(kept, F.array(F.struct(e["start"].alias("start"), e["kind"].alias("kind"), end.alias("end")))).otherwise(_no_spans())

    nothing = F.struct(*(F.lit(-1).alias(c) for c in ("start", "back", "own", "kind")))
    begin = F.struct(F.lit(0).alias("reach"), nothing.alias("last"))
    return F.when(F.size(spans) > 0, running(F.sort_array(events), begin, PLACES, step)).otherwise(_no_spans())


def written(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced together, by the first one's."""
    label = lambda s: F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)), F.lit("]"))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        new = F.array(F.struct(at.alias("start"), s["kind"].alias("kind"), s["start"].alias("end")))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, new).otherwise(_no_spans())

    def joined(parts: Column) -> Column:
        kept = F.transform(running(spans, F.lit(0), PLACES, step), lambda gap: F.concat(cut(parts, gap["start"], gap["end"]), label(gap)))
        rest = cut(parts, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.array_join(F.concat(kept, F.array(rest)), "")

    return F.when(F.size(spans) > 0, once(pieces(text), joined)).otherwise(text)


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each of ``documents``."""
    found = personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
