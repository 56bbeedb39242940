"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 48

# One alternative per candidate type, each with a single capture group. Compatible with both Python and RE2.
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{15,})",
        r"://[^\s:/@]{1,64}:([^\s/@]{4,})@",
        r"(?i:password|passwd|pwd|secret|token|key)[\"']? {0,2}[:=] {0,2}[\"']?([^\s\"',;]{8,})",
        r"([A-Za-z0-9_+][A-Za-z0-9_+/-]{19,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
    ]
)
_CANDIDATE = re.compile(CANDIDATE_PATTERN, re.ASCII)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Context keywords that indicate a secret, and those that indicate a benign identifier or placeholder.
_SECRET_CUES = frozenset(
    "access api apikey auth authorization bearer credential credentials key passphrase passwd password private pwd "
    "secret token".split()
)
_BENIGN_CUES = frozenset(
    "build checksum commit digest dummy etag example hash id integrity md order public request revision sample sha "
    "trace uuid version".split()
)

# Path keywords by category: tests and documentation, generated files, and configuration.
_PATH_CUES = (
    frozenset(
        "doc docs example examples fixture fixtures md mock readme sample spec test tests".split()
    ),
    frozenset("cache dist lock log logs min sum vendor".split()),
    frozenset(
        "conf config credentials deploy env ini pem prod production secrets settings yaml yml".split()
    ),
)

# Words commonly used in identifiers and placeholders.
DEFAULT_DICTIONARY = frozenset(
    "abstract access account admin api application assets auth base buffer build cache change client code config "
    "connection context controller create data database default delete docs dummy enter env environ error event "
    "example factory file format get guide handler here image index input insert key list load local main manager "
    "message model module name null number object output page password path placeholder process provider public "
    "read redacted replace request resource response sample secret server service session set settings source static "
    "store stream string system test text time todo token type update user util value version view with write "
    "your".split()
)


class Candidate(NamedTuple):
    """A potential secret ``value``, its surrounding context on the line, and its document's path."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield the non-overlapping candidates in ``text`` in order, each with its offset in code points.

    Candidates are private key bodies, passwords in URLs, values assigned to a name like ``token``, and any run of
    20 or more characters from common key encodings.
    """
    for match in _CANDIDATE.finditer(text):
        start = match.start(match.lastindex)
        value = match[match.lastindex].rstrip()
        before = (
            text[max(0, start - CONTEXT_CHARS) : start]
            .rstrip("\r\n")
            .rpartition("\n")[2]
        )
        after = text[start + len(value) : start + len(value) + CONTEXT_CHARS].partition(
            "\n"
        )[0]
        yield start, Candidate(value, before, after, path)


def features(
    candidate: Candidate, dictionary: frozenset[str] = DEFAULT_DICTIONARY
) -> list[float]:
    """Extract features: length, entropy, character classes and transitions, dictionary coverage, path and context."""
    value = candidate.value
    length = max(len(candidate.value), 1)
    char_classes = [
        0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
        for char in value
    ]
    transitions = Counter(pairwise(char_classes))
    char_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    words_before = _words(candidate.before)
    words_after = _words(candidate.after)
    path_words = _words(candidate.path)
    context_windows = (
        words_before[-1:],
        words_before[-3:],
        words_before,
        words_after[:3],
    )
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        sum(char in "0123456789abcdefABCDEF" for char in value) / length,
        sum(char in "<>{}[]()*" for char in value),
        *(char_classes.count(char_class) / length for char_class in range(4)),
        *(
            transitions[first, second] / length
            for first in range(4)
            for second in range(4)
        ),
        sum(count for (first, second), count in transitions.items() if first != second)
        / length,
        char_deltas[0] / length,
        char_deltas[1] / length,
        sum(len(word) for word in _words(value) if word in dictionary) / length,
        *(sum(word in cues for word in path_words) for cues in _PATH_CUES),
        *(
            sum(word in cues for word in window)
            for cues in (_SECRET_CUES, _BENIGN_CUES)
            for window in context_windows
        ),
        candidate.before.rstrip("\"' ").endswith(("=", ":")),
        candidate.before.endswith(("'", '"')),
        candidate.after.startswith("@"),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]
