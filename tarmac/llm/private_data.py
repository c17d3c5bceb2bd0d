"""Personal data in texts: cues found by one Aho-Corasick pass, expanded and checked by small local parsers.

The automaton looks for at-signs, URL schemes, digits, plus signs and the names
that secrets are assigned to or begin with. A parser expands each cue to the left and right to
the whole address or number and checks it, so text without a cue costs nothing
more and no parser scans a text twice.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import chunks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "secret")
SECRET_NAMES = ("token", "api_key", "api-key", "apikey", "access_key", "secret", "password", "passwd")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
GROUPED = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]++")
LOGIN = re.compile(r"[^\s/:@?#]++:[^\s/@?#]++@[^\s/?#]++")
IBAN = re.compile(r"(?:[ ]?[A-Z0-9]){15,34}+")
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        row.split(":")
        for row in """
15:NO  16:BE  18:DK,FI,FK,FO,GL,NL,SD  19:MK,SI  20:AT,BA,EE,KZ,LT,LU,MN,XK  21:CH,HR,LI,LV  22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA
23:AE,GI,IL,IQ,OM,SO,TL  24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG  25:LY,PT,ST  26:IS,TR  27:BI,DJ,FR,GR,IT,MC,MR,SM
28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV  29:BR,EG,PS,QA,UA  30:JO,KW,MU,YE  31:MT,SC  32:LC  33:RU
""".split()
    )
    for country in countries.split(",")
}
ASSIGNED = re.compile(r"""["']?[ \t]*+[=:][ \t]*+(?:(["'])([^\s"']{8,}+)\1|([^\s"'<>,;()\[\]{}]{12,}+))""")
# Beginnings of keys that their issuers document.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "xoxb-", "xoxp-", "sk_live_")
KEY = re.compile(r"[A-Za-z0-9_-]{20,}+")
SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@cache
def cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, texts in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("://", ["://"]), ("IBAN", ["IBAN"])):
        for text in texts:
            found.add_word(text, (kind, len(text)))
    for name in SECRET_NAMES:
        for text in (name, name.upper(), name.capitalize()):
            found.add_word(text, ("secret", len(text)))
    for text in KEY_STARTS:
        found.add_word(text, ("key", len(text)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text):
        return False
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_iban(text: str, at: int) -> tuple[int, int] | None:
    """The account number that begins at `at`: as long as its country has them, or else all capitals and digits that follow."""
    if not (match := IBAN.match(text, at)):
        return None
    places = [i for i in range(at, match.end()) if text[i] != " "]
    start, length = places[0], IBAN_LENGTHS.get(text[places[0] : places[0] + 2], 0)
    if 0 < length <= len(places) and valid_iban(text[start : places[length - 1] + 1]):
        return start, places[length - 1] + 1
    follows = text[match.end() : match.end() + 1]
    if not (follows.isascii() and follows.isalnum()) and valid_iban(text[start : match.end()]):
        return start, match.end()
    return None


def find_secret(text: str, at: int) -> tuple[int, int] | None:
    """The value assigned to the name that ends at `at`.

    In quotes it has no blanks, and a digit or a sign or at least 16 characters.
    Without quotes it has both letters and digits and is no address.
    """
    if not (match := ASSIGNED.match(text, at)):
        return None
    if match[1]:
        return match.span(2) if len(match[2]) >= 16 or not match[2].isalpha() else None
    value = match[3].rstrip(".:!?")
    mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return (match.start(3), match.start(3) + len(value)) if mixed and len(value) >= 12 and "://" not in value else None


def find_private(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start and then in the order of KINDS; positions count characters."""
    spans, ends = [], dict.fromkeys((*KINDS, "dotted", "grouped"), 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((kind, start, end))
        ends[kind] = end

    for last, (cue, length) in cues().iter(text):
        at = last + 1 - length
        if cue == "0":
            if at >= ends["dotted"]:
                match = DOTTED.match(text, at)
                ends["dotted"] = match.end()
                parts, start = match[0].split("."), at
                while len(parts) >= 4:
                    end = start + sum(map(len, parts[:4])) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[:4]):
                        add("ip", start, end)
                    parts, start = parts[4:], end + 1
            if at >= ends["grouped"]:
                match = GROUPED.match(text, at)
                ends["grouped"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    add("card", at, match.end())
        elif cue == "@":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                add("email", start, match.end())
        elif cue == "+":
            if match := DIALLED.match(text, at):
                number = match[0].rstrip(" ().-")
                if len(number) >= 4 and 9 <= sum(map(str.isdigit, number)) <= 15:
                    add("phone", at, at + len(number))
        elif cue == "://":
            if match := LOGIN.match(text, last + 1):
                add("login", last + 1, match.end())
        elif cue == "IBAN":
            if span := find_iban(text, last + 1 + text.startswith(":", last + 1)):
                add("iban", *span)
        elif at < ends["secret"]:
            continue
        elif cue == "key":
            if not text[at - 1 : at].isalnum() and (match := KEY.match(text, at)) and any(map(str.isdigit, match[0])):
                add("secret", at, match.end())
        elif span := find_secret(text, last + 1):
            add("secret", *span)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the whole."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end; by start) of the personal data in every text, one row for each row of `docs`.

    Kinds are email, ip, card, phone, login (name and password in a URL), iban
    and secret. Null and empty texts have no spans. Other columns are ignored.
    """

    def run(batches):
        for batch in chunks(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_private(t or "")] for t in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SCHEMA}")


def mask_private(docs: DataFrame) -> DataFrame:
    """`docs` with the personal data in text replaced by its kind; null texts and all other columns stay."""

    def run(batches):
        for batch in chunks(batches, "text"):
            texts = [t and mask(t, find_private(t)) for t in batch["text"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    return docs.mapInArrow(run, docs.schema)


def run_private_spans(spark, folder: str) -> DataFrame:
    """Personal data in `documents`: counts by kind, all spans, and a digest of the spans of the four basic kinds."""
    found = private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
