"""Finding personal data with rules, votes and a classifier learnt without labels.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers; these spans
always count.  Looser patterns propose more spans, such as numbers written another way, and
tokens and keys that open an account.
Three labelers vote on every proposal: its shape, a gazetteer of known domains, card
issuers, calling codes and openings of keys, and the words before it.  Expectation maximisation over all
votes estimates how far each labeler can be trusted, and a logistic classifier learnt from
those estimates decides which loose proposals are personal data.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import text_slices, texts
from candlewick.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "struct<kind:string,start:int,end:int,base:boolean>"

#: An address is found by the mark in its middle: the mark, the characters before it and what follows.
ADDRESS = re.compile("@"), re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
SPELLED_ADDRESS = (re.compile(r" ?(?:\(at\)|\[at\]) ?", re.I), re.compile(r"[\w.%+-]"),
                   re.compile(r"[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+", re.I))
BASE = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I),
    "card": re.compile(r"(?<![\w.+-])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])"),
    "secret": re.compile(r"(?<![\w./+-])[A-Za-z0-9_/+-]{20,}+(?![\w@])"),
}
#: The usual ways of writing what the looser patterns find.
SHAPES = {
    "email": re.compile(r"\w[\w.%+-]* ?(?:\(at\)|\[at\]) ?[\w-]+.*(?:\.|\(dot\)|\[dot\]) ?[a-z]{2,}", re.I),
    "ip": re.compile(r"[0-9a-f]{4}(?::[0-9a-f]{1,4}){7}", re.I),
    "card": re.compile(r"[0-9]{4}([ -]?)[0-9]{6}\1[0-9]{5}"),
    "phone": re.compile(r"\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}|0[0-9]{1,4}[ /-][0-9]{3,4}[ -][0-9]{3,4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"),
    "secret": re.compile(r"(?=\D*[0-9]\D*[0-9]\D*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_/+-]+"),
}
#: Keys and checksums alike are written this way, so it says nothing.
HEXADECIMAL = re.compile("[0-9a-f]+|[0-9A-F]+")
#: No usual way is longer.
LONGEST_SHAPE = 320
#: Words that announce each kind of data, and words that announce other numbers.
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|amex|mastercard|credit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:tel|phone|telephone|telefon|teléfono|téléphone|call|fax|mobile|cell)\b", re.I),
    "secret": re.compile(r"(?:token|secret|password|passwd|credential|bearer|authorization|api.?key|access.?key|private.?key)\b", re.I),
}
OTHER_NUMBERS = re.compile(r"\b(?:version|order|isbn|issn|invoice|page|figure|section|no|nr|id|doi|commit|checksum|digest|hash|md5|sha1|sha256|uuid)\b", re.I)
CONTEXT_CHARS = 30
#: Gazetteer: common top-level domains, the first digits of card issuers, trunk and calling codes, sizes of keys, and
#: the first parts of addresses that hosts have, written with dots or colons.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info")
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
CALLING_CODES = ("1", "33", "34", "44", "49", "0", "7", "39", "81", "86", "91")
DOTTED_RANGES = ((1, 223),)
KEY_STARTS = ("AKIA", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ")
COLON_RANGES = ((0x2000, 0x3FFF), (0xFC00, 0xFDFF), (0xFE80, 0xFEBF))


class Proposal(NamedTuple):
    """A span and what the labelers and the classifier see of it; votes are 1 for, 0 against and -1 for none."""

    kind: str
    start: int
    end: int
    base: bool
    votes: tuple[int, int, int]
    digits: int

    def pattern(self) -> str:
        return " ".join(map(str, (self.kind, *self.votes, self.digits)))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _holds(kind: str, found: str) -> bool:
    """The condition that a match of a pattern must also meet."""
    if kind == "secret":
        return bool(re.search("[0-9]", found) and re.search("[A-Za-z]", found))
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _listed(kind: str, found: str) -> int:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "email":
        return int(re.split(r"\W+", found.lower().rstrip(")]"))[-1] in DOMAINS)
    if kind == "secret":
        return 1 if found.startswith(KEY_STARTS) else -1
    if kind == "ip":
        first, ranges = (int(found.split(":")[0], 16), COLON_RANGES) if ":" in found else (int(found.split(".")[0]), DOTTED_RANGES)
        return int(any(low <= first <= high for low, high in ranges))
    return int(digits.startswith(ISSUERS if kind == "card" else CALLING_CODES))


def _shaped(kind: str, found: str) -> int:
    if kind == "secret" and HEXADECIMAL.fullmatch(found):
        return -1
    return int(len(found) <= LONGEST_SHAPE and bool(SHAPES[kind].fullmatch(found)))


def _addresses(text: str, mark: re.Pattern, before: re.Pattern, after: re.Pattern) -> Iterator[tuple[int, int]]:
    """Where addresses stand.  Each is read outward from its mark, so long runs of letters without one cost nothing."""
    last = 0
    for m in mark.finditer(text):
        if m.start() >= last and (rest := after.match(text, m.end())):
            start = m.start()
            while start > last and before.match(text, start - 1):
                start -= 1
            if start < m.start():
                last = rest.end()
                yield start, last


def proposals(text: str) -> list[Proposal]:
    """Base spans and loose proposals of a text, by kind and start; loose ones never overlap a base span."""
    if not re.search(r"[0-9@\[(]", text):
        return []
    fixed = [("email", *span) for span in _addresses(text, *ADDRESS)]
    fixed += [(kind, *m.span()) for kind, pattern in BASE.items() for m in pattern.finditer(text) if _holds(kind, m[0])]
    loose = [("email", *span) for span in _addresses(text, *SPELLED_ADDRESS)]
    loose += [(kind, *m.span()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)
              if kind not in ("card", "secret") or (luhn(re.sub(r"[^0-9]", "", m[0])) if kind == "card" else _holds(kind, m[0]))]
    taken, out = sorted((start, end) for _, start, end in fixed), []
    reach = list(accumulate((end for _, end in taken), max))
    spans = [(*span, True) for span in fixed]
    for kind, start, end in loose:
        k = bisect_left(taken, (end,))  # base spans that start before this one ends
        if not k or reach[k - 1] <= start:
            spans.append((kind, start, end, False))
    for kind, start, end, base in spans:
        around, found = text[max(0, start - CONTEXT_CHARS):start], text[start:end]
        context = 1 if CUES[kind].search(around) else 0 if OTHER_NUMBERS.search(around) else -1
        out.append(Proposal(kind, start, end, base, (1 if base else _shaped(kind, found), _listed(kind, found), context),
                            min(4, sum(c.isdigit() for c in found) // 4)))
    return sorted(out, key=lambda p: (KINDS.index(p.kind), p.start))


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation maximisation over distinct rows of votes: the probability that each is true.

    Starts from the share of votes in favour; each labeler's rates of for and against
    among true and false spans are then estimated in turn with the spans' truth.  No vote says nothing.
    """
    voted = votes >= 0
    truth = np.where(voted.any(axis=1), (np.where(voted, votes, 0).sum(axis=1) + 0.5) / (voted.sum(axis=1) + 1), 0.5)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - truth), counts * truth])
        logs = np.log(weight.sum(axis=1) + 1)[:, None] + np.zeros((2, len(votes)))
        for j in range(votes.shape[1]):
            rates = np.stack([(weight * (votes[:, j] == v)).sum(axis=1) + 1 for v in (0, 1)])
            rates /= rates.sum(axis=0)
            logs += np.where(voted[:, j], np.log(rates[votes[:, j]]).T, 0)
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return truth


def _features(patterns: list[list[str]]) -> np.ndarray:
    """Kind, each possible vote of each labeler and the number of digits, as 0 or 1, and a constant."""
    values = [*((0, kind) for kind in KINDS), *((j, str(v)) for j in (1, 2, 3) for v in (0, 1)), *((4, str(v)) for v in range(5))]
    return np.array([[1.0, *(float(row[j] == value) for j, value in values)] for row in patterns])


def fit_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on estimated truths, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        slope = features.T @ (counts * (truth - guess)) - ridge * weights
        curve = (features * (counts * guess * (1 - guess))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def learn(docs: DataFrame) -> frozenset[str]:
    """The patterns of votes and features that the classifier takes for personal data, learnt from all of ``docs``.

    Tasks send counts of distinct patterns, of which there are a few hundred at most.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                found.update(p.pattern() for p in proposals(text))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pattern", "n"])

    seen = texts(docs).select("text").mapInArrow(count, "pattern string, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    rows = sorted(map(tuple, seen.collect()))
    if not rows:
        return frozenset()
    patterns, counts = [r[0].split() for r in rows], np.array([float(r[1]) for r in rows])
    truth = estimate_truth(np.array([[int(v) for v in p[1:4]] for p in patterns]), counts)
    features = _features(patterns)
    weights = fit_classifier(features, truth, counts)
    return frozenset(row[0] for row, score in zip(rows, features @ weights) if score > 0)


def spans_of(text: str, accepted: frozenset[str]) -> list[Proposal]:
    return [p for p in proposals(text) if p.base or p.pattern() in accepted]


def find_spans(docs: DataFrame, accepted: frozenset[str]) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; a span has its kind, start and end in code points, and ``base``.

    Spans come by kind, then start.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for part in text_slices(batches):
            spans = [[{"kind": p.kind, "start": p.start, "end": p.end, "base": p.base} for p in spans_of(text, accepted)]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = texts(docs)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<{SPAN}>")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, parted by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, accepted: frozenset[str]) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans one mark stays."""
    out, at = [], 0
    for p in sorted(spans_of(text, accepted), key=lambda p: (p.start, -p.end)):
        if p.start >= at:
            out += [text[at:p.start], f"<{p.kind}>"]
        at = max(at, p.end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, accepted: frozenset[str]) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by marks; other columns and null texts stay as they are."""
    ship_package(docs.sparkSession)
    names = docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            clean = [t if t is None else redacted(t, accepted) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(clean, pa.string()) if c == "text" else part.column(c) for c in names], names)

    return docs.mapInArrow(mask, docs.schema)
