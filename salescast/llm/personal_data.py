"""Find and mask personal data in texts by expanding anchors.

One pass of an Aho-Corasick automaton finds anchors: at-signs, digits, plus
signs before a digit, address schemes and identifier cues such as ``password``
or ``IBAN``. A small deterministic parser for each anchor then expands it to
the boundaries of an address, number or account and validates what it found.
Text without anchors costs only the automaton pass. Spans are in code points,
ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.session import ship_package
from salescast.sources.tables import scan_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "secret")
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/:@?#]+:[^\s/@?#]+@(?=[A-Za-z0-9])")
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?([A-Za-z0-9+/_.-]{12,})")
_IBAN = re.compile(r"[ \t:#.]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")

SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "api-key", "access_key")


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
        found.add_word("+" + digit, ("phone", 2))
    for cue in SECRET_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("secret", len(form)))
    for form in ("IBAN", "Iban", "iban"):
        found.add_word(form, ("iban", 4))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid_iban(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def personal_data_spans(text: str | None) -> list[Span]:
    """All spans ``(kind, start, end)`` of ``text``, by kind in the order of ``KINDS``, then start.

    Matches of one kind never overlap; different kinds may. NULL and empty
    texts have none.
    """
    if not text:
        return []
    spans: list[Span] = []
    email_from = address_from = number_from = 0
    for last, (anchor, width) in _automaton().iter(text):
        at = last - width + 1
        if anchor == "number":
            if at >= address_from:
                chain = _DOTTED.match(text, at)
                address_from, start, parts = chain.end(), at, chain[0].split(".")
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(map(_at_most_255, four)):
                        spans.append(("ip", start, end))
                    start = end + 1
            if at >= number_from:
                chain = _NUMBER.match(text, at)
                number_from = chain.end() if chain else at + 1
                if chain:
                    digits = chain[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        spans.append(("card", at, number_from))
        elif anchor == "email":
            domain = _DOMAIN.match(text, last + 1)
            start = at
            while start > email_from and text[start - 1] in _LOCAL:
                start -= 1
            if domain and start < at:
                email_from = domain.end()
                spans.append(("email", start, email_from))
        elif anchor == "phone":
            number = _PHONE.match(text, at)
            if number and 8 <= sum(c.isdigit() for c in number[0]) <= 15:
                spans.append(("phone", at, number.end()))
        elif anchor == "login":
            login = _LOGIN.match(text, last + 1)
            if login:
                spans.append(("login", last + 1, login.end() - 1))
        elif anchor == "secret":
            value = _SECRET.match(text, last + 1)
            if value and any(c.isdigit() for c in value[1]) and any(c.isalpha() for c in value[1]):
                spans.append(("secret", *value.span(1)))
        else:
            account = _IBAN.match(text, last + 1)
            if account and _valid_iban(account[1].replace(" ", "")):
                spans.append(("iban", *account.span(1)))
    return sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1]))


def masked_text(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(personal_data_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return text if not out else "".join(out) + text[done:]


@F.pandas_udf(SPAN_TYPE)
def find_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of ``personal_data_spans``."""
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in personal_data_spans(t)] for t in batch],
                        dtype=object)


@F.pandas_udf(T.StringType())
def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of ``masked_text``."""
    for batch in texts:
        yield batch.map(masked_text, na_action="ignore")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars`` (where present) counted anew; NULL texts stay."""
    ship_package(docs.sparkSession)
    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each base kind per document, all spans, and a digest of the base spans."""
    ship_package(spark)
    docs = scan_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", find_spans("text").alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))
