"""Find credentials in texts, and link the parts of those that come in several pieces.

Three kinds of secret are plain enough to report alone: values assigned to a name like
``password``, access key ids, and long runs of hexadecimal digits. Other parts say little by
themselves: a user or client id, a mixed string that might be a key, a service address. Such weak parts
are reported only when their complement stands in the same scope, that is in the same
paragraph and close by: an identifier needs a secret and the reverse, an address needs both.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bedside.llm.tables import map_texts

#: Characters between linked parts at most.
SCOPE_CHARS = 300

#: Strong kinds in the order in which they are listed: pattern, group that is measured and its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Weak kinds. Each stands for one part of a credential.
WEAK = {
    "identifier": re.compile(r"""(?<![A-Za-z])(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A),
    "key": re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/=_-])"),
    "endpoint": re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", re.A),
}
PART = {"access": "identifier", "identifier": "identifier", "assign": "secret", "hex": "secret", "key": "secret", "endpoint": "endpoint"}
NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
_ORDER = {kind: k for k, kind in enumerate([*STRONG, *WEAK])}
_PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")


class Span(NamedTuple):
    """A find, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _assigns(text: str) -> bool:
    """Whether any pattern that needs a value after a name can match."""
    return "=" in text or ":" in text


def find_strong(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, group, least) in STRONG.items()
        if kind != "assign" or _assigns(text)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def find_linked(text: str, strong: list[Span], scope_chars: int = SCOPE_CHARS) -> Iterator[Span]:
    """Weak parts whose complements lie in the same scope, found by joining sorted intervals."""
    taken = sorted((span.start, span.end) for span in strong)
    found = {PART[span.kind] for span in strong}
    weak = []
    for kind, pattern in WEAK.items():
        # Kinds follow the order of need: without an identifier no key counts, without either no address.
        if kind == "identifier" and not _assigns(text) or kind != "identifier" and not found.issuperset(set(NEEDS[PART[kind]])):
            continue
        for match in pattern.finditer(text):
            after = bisect_left(taken, (match.end(), 0))
            if not after or taken[after - 1][1] <= match.start():
                weak.append(Span(kind, *match.span()))
                found.add(PART[kind])
    if not weak:
        return
    breaks = [match.start() for match in _PARAGRAPH.finditer(text)]
    parts: dict[str, list[tuple[int, int]]] = {part: [] for part in NEEDS}
    for span in sorted([*strong, *weak], key=lambda s: s.start):
        parts[PART[span.kind]].append((span.start, span.end))
    for span in weak:
        paragraph = bisect_left(breaks, span.start)
        low = breaks[paragraph - 1] if paragraph else 0
        high = breaks[paragraph] if paragraph < len(breaks) else len(text)
        if all(_near(parts[part], span, low, high, scope_chars) for part in NEEDS[PART[span.kind]]):
            yield span


def _near(found: list[tuple[int, int]], span: Span, low: int, high: int, scope_chars: int) -> bool:
    """Whether one of the sorted spans before or after ``span`` is close enough."""
    at = bisect_left(found, (span.start, 0))
    before = at > 0 and found[at - 1][0] >= low and span.start - found[at - 1][1] <= scope_chars
    return before or at < len(found) and found[at][0] < high and found[at][0] - span.end <= scope_chars


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, _ORDER[s.kind], s.end)))


def scan(documents: DataFrame, scope_chars: int = SCOPE_CHARS, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans`` and ``n_linked``.

    ``spans`` lists ``kind:start:end`` of all finds by place, in code points, joined by commas;
    ``base_sha256`` is the digest of that list with the strong kinds alone. ``n_linked`` counts weak
    parts that were reported. Null texts count as empty: no finds, and the digest of an empty list.
    """

    def compute(texts):
        rows = []
        for text in texts:
            text = (text or b"").decode("utf-8", "replace")
            strong = find_strong(text)
            linked = list(find_linked(text, strong, scope_chars))
            counts = [sum(span.kind == kind for span in strong) for kind in STRONG]
            rows.append((*counts, hashlib.sha256(_listed(strong).encode()).hexdigest(), _listed([*strong, *linked]), len(linked)))
        return list(zip(*rows, strict=True)) if rows else [[]] * 6

    return map_texts(documents, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long", compute, keep)
