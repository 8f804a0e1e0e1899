"""Finds personal data by anchors that an Aho-Corasick automaton locates.

One pass over a text reports at-signs, schemes, digit pairs, plus signs and identifier cues.
At each anchor a small parser expands to the boundaries of an e-mail address, an IP address,
a card or phone number, a web address that carries a user name, an account number, or the
value of a password, key or access token, and validates it. Candidates that fail are dropped whole.

Spans are character positions, end exclusive; those of one kind never overlap. Null and
empty texts have none. Every input row gives one output row.
"""

from __future__ import annotations

import re
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.corpus import map_batches, read_table

#: In the order in which spans are listed; the first four are found in any surroundings.
KINDS = ["email", "ip", "card", "phone", "login", "account", "secret"]
DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
#: Words that announce an account or document number, in any case, and what may follow them.
CUES = ["iban", "account", "acct", "passport", "ssn", "tax id"]
#: After a space a number goes on where the next group holds a digit, or is the bank code of an IBAN.
ACCOUNT = re.compile(
    r"(?:\s+(?i:number|no\.?|is)|\s*[:#=])*\s*([A-Za-z]{0,2}[0-9](?:(?:-|[ ](?=[A-Za-z]*[0-9])"
    r"|(?<=[A-Za-z]{2}[0-9]{2})[ ](?=[A-Z]{4}[ ][A-Za-z]*[0-9]))?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")

#: Names of values that give access, in any case. The value is quoted, or holds a digit and no space.
SECRET_CUES = ["token", "password", "passwd", "secret", "api key", "api_key", "apikey", "access_key"]
SECRET = re.compile(r"""["']?\s*[:=]\s*(?:"([^\s"]{6,})"|'([^\s']{6,})'|(?=[^\s"']*[0-9])([^\s"',;]{8,}))""")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "://": "login"}
    anchors |= {f"{a}.{b}": "ip" for a in DIGITS for b in DIGITS}
    anchors |= {f"{a}{gap}{b}": "card" for a in DIGITS for gap in ("", " ", "-") for b in DIGITS}
    anchors |= {f"+{a}": "phone" for a in DIGITS}
    anchors |= {form: kind for kind, cues in (("account", CUES), ("secret", SECRET_CUES)) for cue in cues
                for form in map("".join, product(*({c, c.upper()} for c in cue)))}
    found = ahocorasick.Automaton()
    for text, kind in anchors.items():
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


class Finder:
    """Finds the spans of a text as (kind, start, end), by kind and then start."""

    def __init__(self):
        self.anchors = automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        done, out = dict.fromkeys(KINDS, 0), []
        for last, (kind, length) in self.anchors.iter(text):
            at = last - length + 1
            if at < done[kind] and kind != "email":
                continue
            for start, end, valid in getattr(self, f"_{kind}")(text, at, done[kind]):
                done[kind] = end
                if valid:
                    out.append((kind, start, end))
        return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))

    def _email(self, text: str, at: int, done: int):
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if done <= start < at else None
        return [(start, domain.end(), True)] if domain else []

    def _ip(self, text: str, at: int, done: int):
        start = at
        while start > done and text[start - 1] in DIGITS:
            start -= 1
        chain_end = DOTTED.match(text, start).end()
        found = [(m.start(), m.end(), all(map(_small, m[0].split("."))))
                 for m in FOUR_PARTS.finditer(text, start, chain_end)]
        return [*found, (chain_end, chain_end, False)]

    def _card(self, text: str, at: int, done: int):
        match = CARD.match(text, at)
        digits = re.sub("[ -]", "", match[0])
        return [(at, match.end(), 13 <= len(digits) <= 19 and luhn(digits))]

    def _phone(self, text: str, at: int, done: int):
        match = PHONE.match(text, at)
        return [(at, match.end(), 9 <= sum(c in DIGITS for c in match[0]) <= 15)] if match else []

    def _login(self, text: str, at: int, done: int):
        scheme, match = SCHEME.search(text, max(done, at - 20), at), LOGIN.match(text, at)
        return [(scheme.start(), match.end(), True)] if scheme and match else []

    def _account(self, text: str, at: int, done: int):
        cue = next(c for c in CUES if text[at:at + len(c)].lower() == c)
        match = ACCOUNT.match(text, at + len(cue))
        if not match or at and text[at - 1].isalnum():
            return []
        enough = sum(c in DIGITS for c in match[1]) >= 6
        return [(match.start(1), match.end(1), enough)]

    def _secret(self, text: str, at: int, done: int):
        cue = next(c for c in SECRET_CUES if text[at:at + len(c)].lower() == c)
        match = SECRET.match(text, at + len(cue))
        return [(*match.span(match.lastindex), True)] if match else []


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``found``: the kind, start and end of every span, by kind and then start."""
    def make():
        finder = Finder()

        def one(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in finder.spans(t)] if t else []
                     for t in batch.column(1).to_pylist()]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))],
                                              names=[key, "found"])
        return one

    docs = docs.select(key, text)
    return map_batches(docs, make, f"`{key}` {docs.schema[0].dataType.simpleString()}, "
                                   "found array<struct<kind:string,start:int,end:int>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(KINDS[:4]))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
