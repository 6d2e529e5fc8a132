"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

Patterns find addresses, numbers and phones.  The tokens of a document that hold a
digit or ``@`` also form a conditional random field over the labels none, email,
ip, card and phone: neighbouring tokens share a potential, and so do repeats of
the same token and the nearest tokens of the same shape, however far apart.  Loopy
message passing makes these agree, so that an account number that fails its check
digit, say, is still found when it looks like the document's other card numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.staging import sample_of_texts

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,exact:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` backwards so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield match.span()
        at = text.find("@", free)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches by kind and start; matches that fail their check are dropped."""
    if not TELLING.search(text):
        return []
    spans = [("email", *span) for span in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(DIGIT.findall(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def shape(token: str) -> str:
    """Runs of letters as a, digits as their count, punctuation as it is; at most 40 characters."""
    token = re.sub(r"[^\W\d_]+", "a", token[:80])
    return re.sub(r"\d+", lambda m: f"<{len(m[0])}>", token).strip("\"'.,;:!?*#$%&")[:40]


@dataclass
class Tokens:
    """Tokens with a digit or ``@`` of one text, with their places and what the patterns call them."""

    spans: list[tuple[int, int]]
    texts: list[str]
    shapes: list[str]
    labels: list[int]
    near: list[bool]

    @classmethod
    def of(cls, text: str, exact: list[tuple[str, int, int]]) -> Tokens:
        found = cls([], [], [], [], [])
        by_start = sorted(exact, key=lambda s: s[1])
        at, last = 0, -9
        for n, match in enumerate(TOKEN.finditer(text)):
            if not TELLING.search(match[0]):
                continue
            start, end = match.span()
            while at < len(by_start) and by_start[at][2] <= start:
                at += 1
            covered = at < len(by_start) and by_start[at][1] < end
            found.spans.append((start, end))
            found.texts.append(match[0])
            found.shapes.append(shape(match[0]))
            found.labels.append(LABELS.index(by_start[at][0]) if covered else 0)
            found.near.append(n == last + 1)
            last = n
        return found

    def links(self) -> list[tuple[int, int, str]]:
        """Pairs that share a potential: neighbours in the text, and each token with its last repeat and last like shape."""
        pairs, seen = [], {}
        for i, (token, form) in enumerate(zip(self.texts, self.shapes)):
            if self.near[i]:
                pairs.append((i - 1, i, "next"))
            repeat = seen.get(("same", token))
            alike = seen.get(("like", form))
            if repeat is not None:
                pairs.append((repeat, i, "same"))
            if alike is not None and alike != repeat:
                pairs.append((alike, i, "like"))
            seen["same", token] = seen["like", form] = i
        return pairs


@dataclass(frozen=True)
class Field:
    """Log potentials: of each label by token shape, and of label pairs by kind of link."""

    shapes: dict[str, list[float]]
    unseen: list[float]
    pairs: dict[str, list[list[float]]]

    def beliefs(self, tokens: Tokens, rounds: int = 8):
        """Label probabilities of every token after loopy message passing; labels of exact spans are given."""
        own = np.array([self.shapes.get(s, self.unseen) for s in tokens.shapes])
        given = np.array(tokens.labels)
        own[given > 0] = -20.0
        own[np.flatnonzero(given), given[given > 0]] = 0.0
        links = tokens.links()
        if links:
            left, right = np.array([x[0] for x in links]), np.array([x[1] for x in links])
            potential = np.exp(np.array([self.pairs[x[2]] for x in links]))
            source, target = np.concatenate([left, right]), np.concatenate([right, left])
            potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), len(LABELS)))
            for _ in range(rounds):
                total = own.copy()
                np.add.at(total, target, messages)
                sent = total[source] - messages[back]
                sent = np.exp(sent - sent.max(axis=1, keepdims=True))
                new = np.log(np.einsum("ea,eab->eb", sent, potential))
                messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            own = own.copy()
            np.add.at(own, target, messages)
        odds = np.exp(own - own.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, max_documents: int = 20_000, max_shapes: int = 20_000) -> Field:
    """Learns potentials from about ``max_documents`` texts with a digit or ``@``, labelled by the exact patterns.

    Counts of shapes and of linked label pairs become smoothed log frequencies, so
    one pass over the sample is enough; only the ``max_shapes`` most frequent shapes are kept.
    """
    telling = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    sample = sample_of_texts(telling, max_documents)

    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                tokens = Tokens.of(text, exact_spans(text))
                for form, label in zip(tokens.shapes, tokens.labels):
                    counts["shape", form, label, 0] += 1
                for i, j, link in tokens.links():
                    counts["link", link, tokens.labels[i], tokens.labels[j]] += 1
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["part", "entry", "a", "b", "n"])

    counted = sample.mapInPandas(count, "part string, entry string, a int, b int, n long")
    rows = counted.groupBy("part", "entry", "a", "b").agg(F.sum("n").alias("n"))
    return _field(rows.orderBy("part", F.desc("n"), "entry", "a").limit(max_shapes).collect())


def _field(rows: list) -> Field:
    shapes: dict[str, np.ndarray] = {}
    overall = np.ones(len(LABELS))
    pairs = {link: np.eye(len(LABELS)) + 0.1 for link in ("next", "same", "like")}
    for r in rows:
        if r.part == "shape":
            shapes.setdefault(r.entry, np.zeros(len(LABELS)))[r.a] += r.n
            overall[r.a] += r.n
        else:
            pairs[r.entry][r.a, r.b] += r.n
    prior = overall / overall.sum()

    def ratio(table):  # how much more often two labels are linked than by chance
        joint = table / table.sum()
        return np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))).clip(-3, 3).tolist()

    return Field(
        {form: np.log((n + prior) / (n.sum() + 1)).tolist() for form, n in shapes.items()},
        np.log(prior).tolist(),
        {link: ratio(table) for link, table in pairs.items()},
    )


def find_private_data(docs: DataFrame, field: Field, least: float = 0.9) -> DataFrame:
    """The spans of personal data of every whole text: doc_id and spans.

    A span has its kind, start, end (code points, end exclusive) and whether an exact
    pattern found it.  The random field adds tokens outside those spans whose
    probability of a kind is ``least`` or more; tokens side by side make one span
    each.  Null and empty texts have no spans.  Spans come by kind, then start.
    """
    def spans_of(text: str | None) -> list[dict]:
        exact = exact_spans(text) if text else []
        spans = [(KINDS.index(kind), start, end, True) for kind, start, end in exact]
        if text and TELLING.search(text):
            tokens = Tokens.of(text, exact)
            if tokens.spans:
                for span, label, belief in zip(tokens.spans, tokens.labels, field.beliefs(tokens)):
                    if not label and 1 - belief[0] >= least:
                        spans.append((int(belief[1:].argmax()), *span, False))
        return [{"kind": KINDS[k], "start": s, "end": e, "exact": x} for k, s, e, x in sorted(spans)]

    def search(batches: Iterator) -> Iterator:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [spans_of(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, spans {SPAN_TYPE}")
