"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by fixed patterns. Data written in other ways (``jo (at)
example.com``, phone numbers without a country code) is found by a conditional random
field (``sequence_tagger``), which is trained on the small labelled table below. The
field looks at the surroundings of digits, ``@`` signs and spelt-out ones, wherever they
stand in the text. What it finds must still hold a plausible address or number, and
never overlaps what the patterns found.

Defined results: a NULL text has no data and stays NULL when masked. Positions count code
points, the end exclusive.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.sequence_tagger import Tagger, Tokens

KINDS = ["email", "ip", "card", "phone"]
SPAN = "array<struct<kind: string, start: int, end: int, fixed: boolean>>"

#: Made-up training texts; data stands in braces behind its kind.
LABELLED = """
write to {email:jo (at) example.com} for more
mail {email:mara [at] mail.example.org} today
contact {email:li.wei (at) example (dot) net} soon
send it to {email:sam dot hill at example dot com} please
reach me via {email:kim at example dot org}, thanks
email: {email:otto.b [at] example [dot] com}
you find {email:ana_9 (at) shop.example.com} there
tel {phone:974-555-3436} in the evening
call {phone:(974) 555-3436} now
phone: {phone:212.555.0143} or later
our number is {phone:212 555 0187} for orders
mobile {phone:0151 5550 1234} until noon
fax {phone:030 5550199} on weekdays
ring {phone:0044 20 7946 0958} at home
she left {phone:(030) 555-0122} on the note
dial {phone:555-0143-221} and wait
card {card:4111.1111.1111.1111} was charged
visa {card:4111/1111/1111/1111} expires soon
payment by {card:4111 - 1111 - 1111 - 1111} failed
the host {ip:192 . 0 . 2 . 17} is down
server {ip:192-0-2-55} answers
ip {ip:198_51_100_7} was blocked
version 2.0 of the license
released under version 3. of it
in the year 2024 and 2025
on 2024-01-31 at 10:45:00
from 31.12.2023 to 01.01.2024
pages 120-135 of volume 12
the price is 1,299.00 today
it costs 49.99 or 1.250.000 in all
isbn 978-3-16-148410-0 is out
order 20240131-7781 has left
invoice 4500012345 was paid
room 12.04.117 on floor 3
token = "9233a8ecf7c5b09fe594"
a 3-2 win and 15 points at home
at 5 o'clock we met at 10 main street
scores of 10 - 12 - 9 - 11 in the sets
chapter 3.2.1.4 explains it
article 12 (3) and section 4 (2)
the file 0001_final_02.txt is here
phone 12 pro costs 999 at the shop
we look at example 3 dot by dot
the dot on the i at the end
1234567890123456 is a long number
9807915762804490 units in 1 000 000 000 parts
"""

TRIGGER = re.compile(r"[0-9@]+|[(\[](?:at|dot)[)\]]| dot ", re.IGNORECASE)
#: Characters of context on either side of a trigger.
CONTEXT = 40

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: What a tagged span must hold: a number by itself, or an address with its sign and dot spelt somehow.
#: Scripts without spaces may touch it (Thai to Khmer, kana, Han), and an address ends at the marks between fields.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
LETTER = rf"[^\W{UNSPACED}]"
NUMBER = re.compile(rf"(?<!{LETTER})\(?[0-9](?:[ ()./_-]{{0,3}}[0-9])+(?!{LETTER})")
DOT = r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
SPELT = re.compile(
    rf"{LETTER}[^\s,;:|=\"'<>(){{}}\[\]@{UNSPACED}]*(?:{DOT}{LETTER}+)* ?(?:@|[(\[]at[)\]]|\bat\b) ?"
    rf"{LETTER}(?:{LETTER}|-)*(?:{DOT}{LETTER}(?:{LETTER}|-)*)+",
    re.IGNORECASE,
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _plausible(kind: str, found: str) -> bool:
    digits = "".join(DIGITS.findall(found))
    if kind == "ip":
        parts = DIGITS.findall(found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return True


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; each ``@`` is looked at once, so long runs of letters cost no more."""
    end = 0
    at = text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """What the fixed patterns find: start, end and kind, by start and then in the order of kinds."""
    found = [(s, e, "email") for s, e in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if _plausible(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@functools.lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    """The random field, trained on the labelled table once per worker process."""
    examples = []
    for line in LABELLED.strip().splitlines():
        text, marked = "", []
        for part in re.split(r"(\{.*?\})", line):
            kind, _, data = part[1:-1].partition(":") if part.startswith("{") else ("", "", part)
            marked += [KINDS.index(kind) + 1 if kind else 0] * len(data)
            text += data
        tokens = Tokens.of(text)
        examples.append((tokens, [marked[s] for s, _ in tokens.spans]))
    return Tagger(examples, len(KINDS) + 1)


def _window_start(text: str, trigger: int) -> int:
    """Where the surroundings of a trigger start: behind the first white space in them, if there is any."""
    start = max(0, trigger - CONTEXT)
    return next((s for s in range(start, trigger + 1) if s == 0 or text[s - 1].isspace()), start)


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Surroundings of triggers; near ones are joined."""
    start = end = -1
    for m in TRIGGER.finditer(text):
        if end >= 0 and m.start() - CONTEXT <= end:
            end = m.end() + CONTEXT
            continue
        if end >= 0:
            yield start, min(end, len(text))
        start, end = _window_start(text, m.start()), m.end() + CONTEXT
    if end >= 0:
        yield start, min(end, len(text))


def tagged_spans(texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """What the random field finds in each text."""
    windows, tokens = [], []
    for i, text in enumerate(texts):
        for start, end in _windows(text):
            windows.append((i, start))
            tokens.append(Tokens.of(text[start:end]))
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for (i, offset), seen, tags in zip(windows, tokens, trained_tagger().predict(tokens), strict=True):
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            if not tags[a]:
                continue
            kind, start, end = KINDS[tags[a] - 1], offset + seen.spans[a][0], offset + seen.spans[b - 1][1]
            data = (SPELT if kind == "email" else NUMBER).search(texts[i], start, end)
            if data and _plausible(kind, data[0]):
                found[i].append((*data.span(), kind))
    return found


def find_spans(texts: Iterable[str | None]) -> list[list[dict]]:
    """All personal data of each text, in order; ``fixed`` marks what the patterns found."""
    texts = [t or "" for t in texts]
    out = []
    for text, tagged in zip(texts, tagged_spans(texts), strict=True):
        fixed = fixed_spans(text) if TRIGGER.search(text) else []
        taken = sorted((s, e) for s, e, _ in fixed)
        ends = np.maximum.accumulate([e for _, e in taken]) if taken else np.empty(0)
        starts = [s for s, _ in taken]

        def free(start: int, end: int, starts=starts, ends=ends) -> bool:
            k = int(np.searchsorted(starts, end))
            return k == 0 or ends[k - 1] <= start

        spans = [(*s, True) for s in fixed] + [(*s, False) for s in tagged if free(s[0], s[1])]
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        out.append([{"kind": k, "start": s, "end": e, "fixed": f} for s, e, k, f in spans])
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: kind, start and end of every span found in the text."""

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(find_spans(batch), index=batch.index, dtype=object)

    return docs.withColumn("personal_data", F.pandas_udf(find, SPAN)(F.col("text")))


def mask(text: str, spans: Iterable[dict]) -> str:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            out += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the personal data in every text by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``."""

    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [t if t is None or not s else mask(t, s) for t, s in zip(batch, find_spans(batch), strict=True)], dtype=object
            )

    return docs.withColumn("text", F.pandas_udf(masked, "string")(F.col("text")))
