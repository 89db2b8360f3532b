"""Find personal data in texts: anchors first, then local parsers around them.

One Aho-Corasick pass over a text finds the few characters and words that
personal data cannot do without: at-signs, digits, plus signs, URL schemes and
account cues. From each anchor a parser of its kind reads on to both sides and
checks what it read. Kinds, in the order of reports:

* ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits that pass the
  Luhn check) and ``phone`` (9 to 15 digits after a plus sign): matches of their
  patterns from left to right without overlap; one that fails its check is passed over
* ``login``: user name and password inside a URL
* ``account``: an IBAN with valid check digits, or digits, after a word that announces them

Positions count code points, ends excluded. NULL texts count as ''. Repeated
rows give repeated results; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from songstar.llm.text_batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
ACCOUNT_CUES = ("iban", "IBAN", "account", "Account", "ACCOUNT", "passport", "Passport", "PASSPORT", "SSN", "ssn")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]{1,256}:[^\s/@]{1,256}@")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?))? ?[:#=]? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,29})(?![A-Za-z0-9])")


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Every second digit from the right counts double, less 9 if over 9; the sum ends in 0."""
    return (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def valid_account(text: str) -> bool:
    """Plain digits pass; an IBAN needs check digits that give 1 modulo 97."""
    code = text.replace(" ", "").replace("-", "")
    return code.isdigit() or int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789", *ACCOUNT_CUES):
        found.add_word(word, "0" if word.isdigit() else word if len(word) < 4 and not word.isalpha() else "account")
    found.make_automaton()
    return found


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every piece of personal data, by kind."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    past = dict.fromkeys(KINDS, 0)  # up to where each kind has read
    for at, anchor in anchors().iter(text):
        if anchor == "0":
            if at >= past["ip"]:
                if m := IP.match(text, at):
                    if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split("."))):
                        spans["ip"].append(m.span())
                past["ip"] = (m or DIGITS.match(text, at)).end()
            if at >= past["card"] and (m := CARD.match(text, at)):
                past["card"] = m.end()
                if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
                    spans["card"].append(m.span())
        elif anchor == "@":
            if m := DOMAIN.match(text, at + 1):
                start = at
                while start > past["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at:
                    spans["email"].append((start, m.end()))
                    past["email"] = m.end()
        elif anchor == "+":
            if (m := PHONE.match(text, at)) and 9 <= len(digits_of(m[0])) <= 15:
                spans["phone"].append(m.span())
        elif anchor == "://":
            if m := LOGIN.match(text, at + 1):
                spans["login"].append((m.start(), m.end() - 1))
        elif (m := ACCOUNT.match(text, at + 1)) and m.start(1) >= past["account"] and valid_account(m[1]):
            spans["account"].append(m.span(1))
            past["account"] = m.end(1)
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, a count per base kind, base_sha256 (of the base spans) and spans
    (all spans as ``kind:start:end``, by kind and start, joined by commas)."""

    def make():
        def of_text(text: str) -> tuple:
            found = personal_spans(text)
            listed = {k: [f"{k}:{a}:{b}" for a, b in found[k]] for k in KINDS}
            base = ",".join(s for k in BASE_KINDS for s in listed[k])
            return *(len(found[k]) for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(s for k in KINDS for s in listed[k])

        return of_text

    fields = [(f"n_{k}", T.LongType()) for k in BASE_KINDS] + [("base_sha256", T.StringType()), ("spans", T.StringType())]
    return map_texts(docs, fields, make)
