"""Finds credentials in text: known patterns, and strings of high sliding-window entropy."""

from __future__ import annotations

import re
from itertools import islice
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from impressionist.llm.texts import per_document, sha256_hex

# Kind, pattern, group whose length counts, least length. Letters match ASCII letters only.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Strings long enough for a window that mix digits and letters; words alone never qualify.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
PART = re.compile(r"[^/]+")
# Least entropy of a window in bits per character, by the window's characters. Random windows
# of 20 reach about 3.4 with 16 different characters and 4.1 with 64.
LEAST_ENTROPY = {"hex": 3.0, "one case": 3.5, "mixed case": 3.7}
# What looks random and isn't secret, as a part of a path or a whole stretch of high entropy: UUIDs,
# dates and times, words joined by signs, and samples.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"\d{4}-\d\d-\d\d(T\d+Z?)?([_-]+(\d+[A-Za-z]{0,2}|[A-Za-z]+))*[_-]*",
    r"[/_-]*([A-Za-z]+|\d+)([/_-]+([A-Za-z]+|\d+))+[/_-]*",
    r"(?i).*(example|sample|placeholder|abcdefgh|12345678).*",
)


def _classes(char: str) -> tuple[bool, bool, bool, bool]:
    """Whether the character rules out lower-case hex, upper-case hex, no upper case, no lower case."""
    return char not in "0123456789abcdef", char not in "0123456789ABCDEF", char.isupper(), char.islower()


def high_entropy_spans(text: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal stretches of ``text`` covered by windows whose entropy reaches its class's bound.

    The class follows from the characters in the window. Moving it by one character changes two
    counts of characters and of classes, so the scan is linear.
    """
    # Entropy is log2(window) - sum(c * log2(c)) / window over the character counts c.
    hexadecimal, one_case, mixed = ((log2(window) - least) * window + 1e-9 for least in LEAST_ENTROPY.values())
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    kinds = {c: _classes(c) for c in set(text)}
    counts, total, spans = dict.fromkeys(kinds, 0), 0.0, []
    small = large = upper = lower = 0
    for end, char in enumerate(text, 1):
        if end > window:
            old = text[end - window - 1]
            n = counts[old]
            counts[old] = n - 1
            total += weight[n - 1] - weight[n]
            a, b, c, d = kinds[old]
            small, large, upper, lower = small - a, large - b, upper - c, lower - d
        n = counts[char]
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        a, b, c, d = kinds[char]
        small, large, upper, lower = small + a, large + b, upper + c, lower + d
        if end >= window and total <= (hexadecimal if not (small and large) else mixed if upper and lower else one_case):
            if spans and spans[-1][1] >= end - window:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
    return spans


def _rest(text: str, start: int, end: int, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of text[start:end] without the sorted ``cuts`` and the signs next to them."""
    left = []
    for a, b in [*cuts, (end, end)]:
        if start < a:
            left.append((start, a))
        start = max(start, b)
    if not cuts:
        return left
    bare = [(a, text[a:b].lstrip("/_-"), b) for a, b in left]
    return [(b - len(rest), b - len(rest) + len(rest.rstrip("/_-"))) for _, rest, b in bare]


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then kind.

    Pattern matches always stay; entropy adds stretches that overlap none of them. The allow list
    takes out single parts of a path and whole stretches, never what stands beside them.
    """
    found = [
        (m.start(), k, m.end())
        for k, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    known, at = sorted((start, end) for start, _, end in found), 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        cuts = [(p.start() + m.start(), p.end() + m.start()) for p in PART.finditer(m[0]) if allowed.fullmatch(p[0])]
        for start, end in islice(known, at, None):
            if start >= m.end():
                break
            if end > m.start():
                cuts.append((start, end))
        for start, end in _rest(text, *m.span(), sorted(cuts)):
            for a, b in high_entropy_spans(text[start:end]) if end - start >= WINDOW else ():
                stretch = text[start + a : start + b]
                if MIXED.match(stretch) and not allowed.fullmatch(stretch):
                    found.append((start + a, len(PATTERNS), start + b))
    return [(start, KINDS[k], end) for start, k, end in sorted(found)]


def scan_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Secrets in every document: counts by kind and all spans as ``kind:start:end``.

    Offsets count code points, the end is exclusive. base_sha256 is the SHA-256 of the pattern
    matches alone, joined like spans. Null texts count as empty and have no spans.
    """
    pattern = "|".join(f"(?:{a})" if not a.startswith("(?i)") else f"(?i:{a[4:]})" for a in allowed)

    def make_worker():
        allow = re.compile(pattern or r"(?!)")

        def scan(text: str):
            found = find_secrets(text, allow)
            n = [sum(kind == k for _, kind, _ in found) for k in KINDS]
            spans = [f"{kind}:{start}:{end}" for start, kind, end in found]
            base = ",".join(s for s in spans if not s.startswith("entropy:"))
            return (*n, sha256_hex(base.encode()), ",".join(spans))

        return scan

    columns = [(f"n_{k}", T.LongType()) for k in KINDS]
    columns += [("base_sha256", T.StringType()), ("spans", T.StringType())]
    return per_document(docs, columns, make_worker, id_col, text_col)
