"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain rules find what is written in the usual way.  A character tagger, trained
on labelled spans, adds what stands like personal data but breaks a rule, such
as a phone number without its country code or a card number with a wrong digit.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.char_tagger import PADDING, Tagger, character_ids
from tagloom.llm.texts import free_name, map_texts
from tagloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 128, 64
SAMPLE = 2000        # texts with a digit or an @ that labelled spans are taken from, about
SPANS_OF_A_TEXT = 20 # labelled spans taken from one of them at most

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_by_rule(text: str, strict: bool = True) -> list[Span]:
    """Spans (kind, start, end) by kind, then start.  Not ``strict``: card
    numbers need not pass their check sum.  Linear also in long runs."""
    if not _SIGN.search(text):
        return []
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and (not strict or passes_luhn(digits)):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# What a tagged span must hold to count.
_DIGITS = {"ip": range(4, 13), "card": range(13, 20), "phone": range(7, 16)}


def _plausible(kind: str, text: str) -> bool:
    if kind == "email":
        return "@" in text[1:-1] and " " not in text
    return len(_digits(text)) in _DIGITS[kind] and (kind != "ip" or text.count(".") == 3) and not re.search(r"[^\W\d_]", text)


def labelled_windows(text: str, seed: int = 0) -> tuple[list[str], list[list[int]]]:
    """Windows around labelled spans with a tag per character, 0 for none.

    Some spans are written anew, so that the tagger meets the forms that the
    rules do not know.
    """
    r, windows, tags = random.Random(seed), [], []
    spans = find_by_rule(text, strict=False)
    others = [("", m.start(), m.end()) for m in re.finditer(r"\S*[0-9@]\S*", text)]
    for kind, start, end in r.sample(spans, min(len(spans), SPANS_OF_A_TEXT)) + others[:SPANS_OF_A_TEXT]:
        left = max(0, start - r.randrange(8, WINDOW - 8))
        written = text[start:end]
        if kind == "phone" and r.random() < 0.5:
            written = re.sub(r"^\+\d{1,3}[ .-]?", "", written)
        elif kind == "card" and r.random() < 0.3:
            written = r.choice(" -").join(re.findall(r"\d{1,4}", _digits(written)))
        window = text[left:start] + written + text[end:end + WINDOW]
        mark = [0] * len(window)
        for other, a, b in spans:
            if b <= start or a >= end:
                a, b = (x - left + (len(written) - end + start) * (x >= end) for x in (a, b))
                mark[max(0, a):max(0, b)] = [KINDS.index(other) + 1] * (min(len(window), b) - max(0, a))
        if kind:
            mark[start - left:start - left + len(written)] = [KINDS.index(kind) + 1] * len(written)
        elif any(a < end and b > start for _, a, b in spans):
            continue  # part of a span
        windows.append(window[:WINDOW])
        tags.append(mark[:WINDOW])
    return windows, tags


def train_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Tagger | None:
    """A tagger from the labelled spans of about ``sample`` texts, chosen by a
    hash of ``key``; None if they have no span."""
    signed = docs.filter(F.col(text).rlike("[0-9@]"))
    n = signed.count()
    some = signed.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < min(1.0, sample / max(n, 1)) * (1 << 20))
    rows = map_texts(some, text, lambda: labelled_windows, "windows array<string>, tags array<array<int>>", [key])
    rows = sorted((w, t) for r in rows.select("result.*").collect() for w, t in zip(*r))
    if not any(any(t) for _, t in rows):
        return None
    x = np.full((len(rows), WINDOW), PADDING)
    y = np.zeros((len(rows), WINDOW), np.int64)
    for i, (window, tags) in enumerate(rows):
        x[i, :len(window)], y[i, :len(tags)] = character_ids(window), tags
    return Tagger(len(KINDS) + 1).fit(x, y)


def span_finder(tagger: Tagger | None) -> Callable[[str], list[tuple[str, int, int, bool]]]:
    """A function of a text: spans (kind, start, end, by_rule) by kind, then start.

    The tagger reads windows that overlap by half.  A span at the inner edge
    of a window is left to the next one.  Of all windows' spans, the longest
    wins where they meet, and what the rules found stays as it is.  Every kind
    has a digit or an @, so windows without either hold nothing.
    """

    def tagged(text: str) -> list[Span]:
        signs = {m.start() // STEP for m in _SIGN.finditer(text)}
        starts = sorted({s * STEP for k in signs for s in (k - 1, k) if s >= 0})
        found = set()
        for at in range(0, len(starts), 256):
            block = starts[at:at + 256]
            x = np.full((len(block), WINDOW), PADDING)
            for row, s in zip(x, block):
                ids = character_ids(text[s:s + WINDOW])
                row[:len(ids)] = ids
            for s, path in zip(block, tagger.decode(x)):
                edges = [0, *(np.nonzero(np.diff(path))[0] + 1).tolist(), WINDOW]
                for a, b in zip(edges, edges[1:]):
                    cut = a == 0 and s > 0 or b == WINDOW and s + WINDOW < len(text)
                    if path[a] and not cut:
                        part = text[s + a:s + b]
                        start = s + a + len(part) - len(part.lstrip())
                        found.add((KINDS[path[a] - 1], start, start + len(part.strip())))
        return [f for f in found if _plausible(f[0], text[f[1]:f[2]])]

    def find(text: str) -> list[tuple[str, int, int, bool]]:
        ruled = find_by_rule(text)
        taken = [(a, b) for _, a, b in ruled]
        spans = [(*s, True) for s in ruled]
        if tagger and _SIGN.search(text):
            for kind, a, b in sorted(tagged(text), key=lambda s: (s[1] - s[2], s)):
                if all(b <= c or a >= d for c, d in taken):
                    taken.append((a, b))
                    spans.append((kind, a, b, False))
        return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text", keep: list[str] | None = None,
                       result: str = "result") -> DataFrame:
    """``keep`` and a struct ``result`` with arrays kind, start, end and by_rule,
    in code points, the end exclusive.  A null text has no spans."""

    def make():
        find = span_finder(tagger)
        return lambda t: tuple(zip(*found)) if (found := find(t)) else ([], [], [], [])

    return map_texts(docs, text, make, "kind array<string>, start array<int>, end array<int>, by_rule array<boolean>", keep, result)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """The rows with each span replaced by its kind, as in ``[email]``."""

    def make():
        find = span_finder(tagger)

        def mask(t: str) -> tuple[str]:
            parts, done = [], 0
            for kind, a, b, _ in sorted(find(t), key=lambda s: s[1:3]):
                if a >= done:
                    parts += t[done:a], f"[{kind}]"
                done = max(done, b)
            return ("".join((*parts, t[done:])),)

        return mask

    name = free_name(docs, "masked")
    masked = map_texts(docs, text, make, "text string", result=name)
    return masked.withColumn(text, F.when(F.col(text).isNotNull(), F.col(f"{name}.text"))).drop(name)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by rule, and all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_tagger(docs), keep=["doc_id"]).select(
        "doc_id", F.arrays_zip("result.kind", "result.start", "result.end", "result.by_rule").alias("spans"))
    ruled = F.filter("spans", lambda s: s["by_rule"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(written(ruled), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
