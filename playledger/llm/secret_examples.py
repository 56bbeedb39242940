"""Synthetic training data for the secret scanner, for use until a team has reviewed findings of its own.

Every value is randomly generated in the format of a common credential or false positive. None is a real secret.
"""

import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.llm.secret_candidates import DEFAULT_DICTIONARY, find_candidates
from playledger.sources.literals import literal_rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Variable names for secrets and benign identifiers, and templates for common assignment syntaxes.
_SECRET_NAMES = "token api_key apiKey secret client_secret access_token auth_token secret_key private_key".split()
_PASSWORD_NAMES = "password db_password passwd pwd".split()
_BENIGN_NAMES = "commit sha256 md5 checksum digest etag request_id trace_id uuid revision hash integrity".split()
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "{} {}",
]

# Paths more likely to contain secrets, and paths more likely to contain false positives.
_HIGH_RISK_PATHS = [
    ".env",
    "config/production.yaml",
    "deploy/settings.py",
    "src/client.js",
    "keys/server.pem",
]
_LOW_RISK_PATHS = [
    "docs/guide.md",
    "README.md",
    "tests/fixtures/data.json",
    "package-lock.json",
    "logs/build.log",
]


def generate_synthetic_findings(
    spark: SparkSession, n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Return labelled candidates from ``n_lines`` synthetic lines, half of which contain a secret."""
    rng, rows = _ExampleGenerator(seed), []
    for index in range(n_lines):
        is_secret = index % 2 == 0
        line = f"{rng.prose()} {rng.choice(_SECRET_GENERATORS if is_secret else _FALSE_POSITIVE_GENERATORS)(rng)} {rng.prose()}".strip()
        paths = (
            _HIGH_RISK_PATHS if is_secret == (rng.random() < 0.75) else _LOW_RISK_PATHS
        )
        path = rng.choice(paths) if rng.random() < 0.5 else ""
        rows += [
            (*candidate, is_secret) for _, candidate in find_candidates(line, path)
        ]
    return literal_rows(spark, rows, FINDINGS_SCHEMA)


class _ExampleGenerator(random.Random):
    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def hex(self) -> str:
        return self.any_case(self.chars(_HEX, 24, 32, 40, 48, 64))

    def any_case(self, text: str) -> str:
        return text.upper() if self.random() < 0.2 else text

    def word(self, n_syllables: int) -> str:
        return "".join(
            self.chars("bcdfghlmnprstw", 1, 1, 2) + self.choice("aeiou")
            for _ in range(n_syllables)
        )

    def prose(self) -> str:
        return " ".join(
            self.word(self.randint(1, 3)) for _ in range(self.choice([0, 0, 2, 8]))
        )

    def identifier(self) -> str:
        words = self.choices(sorted(DEFAULT_DICTIONARY), k=self.randint(3, 6))
        separator = self.choice(["_", "-", "/", ""])
        return (
            self.any_case(separator.join(words))
            if separator
            else "".join(map(str.title, words))
        )

    def assigned(self, names: list[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.any_case(self.choice(names)), value
        )

    def maybe_assigned(self, names: list[str], value: str) -> str:
        return self.assigned(names, value) if self.random() < 0.5 else value

    def prefixed_key(self) -> str:
        """Generate an API key in one of the published formats that have a fixed prefix."""
        prefix = self.choice(
            [
                "ghp_",
                "sk_live_",
                "sk-",
                "AIza",
                "glpat-",
                f"xoxb-{self.chars(string.digits, 12)}-",
            ]
        )
        return prefix + self.chars(_BASE62, 24, 32, 36, 48)

    def placeholder(self) -> str:
        name = self.identifier()
        masks = [
            self.choice("x*X0") * self.randint(8, 40),
            string.ascii_lowercase + "123456",
            "1234567890" * 2,
        ]
        return self.choice(
            [
                name,
                f"<{name}>",
                f"${{{name}}}",
                f"os.environ[{name}]",
                f"get({name})",
                *masks,
            ]
        )


_SECRET_GENERATORS: list[Callable[[_ExampleGenerator], str]] = [
    lambda rng: rng.assigned(_SECRET_NAMES, rng.hex()),
    lambda rng: rng.assigned(
        _SECRET_NAMES, rng.chars(rng.choice([_BASE62, _BASE64]), 20, 32, 40, 44, 64)
    ),
    lambda rng: rng.assigned(
        _PASSWORD_NAMES, rng.chars(_BASE62 + "!#$%&?", 10, 12, 16, 20)
    ),
    lambda rng: rng.maybe_assigned(_SECRET_NAMES, rng.prefixed_key()),
    lambda rng: rng.maybe_assigned(
        ["access_key", "aws_access_key_id"], "AKIA" + rng.chars(_BASE32, 16)
    ),
    lambda rng: f"Bearer eyJ{rng.chars(_BASE62, 33)}.eyJ{rng.chars(_BASE62, 60, 120)}.{rng.chars(_BASE62, 43)}",
    lambda rng: f"postgres://{rng.word(2)}:{rng.chars(_BASE62, 8, 12, 20)}@{rng.word(3)}.invalid",
    lambda rng: "-----BEGIN PRIVATE KEY-----\n"
    + f"{rng.chars(_BASE64, 64)}\n" * rng.randint(1, 6)
    + "-----END",
]

_FALSE_POSITIVE_GENERATORS: list[Callable[[_ExampleGenerator], str]] = [
    lambda rng: rng.maybe_assigned(_BENIGN_NAMES, rng.hex()),
    lambda rng: rng.maybe_assigned(
        _BENIGN_NAMES, str(uuid.UUID(int=rng.getrandbits(128), version=4))
    ),
    lambda rng: rng.maybe_assigned(
        ["order", "id"], rng.chars(string.digits, 20, 24, 30)
    ),
    lambda rng: rng.assigned(
        [*_BENIGN_NAMES, "public_key"], rng.chars(_BASE64, 27, 43, 86) + "="
    ),
    lambda rng: rng.assigned(_SECRET_NAMES + _PASSWORD_NAMES, rng.placeholder()),
    lambda rng: rng.identifier() + rng.choice(["", "", "_v2", "-2024-01-15", "/1.4"]),
    lambda rng: rng.choice([str.lower, str.title, str.upper])(
        rng.word(rng.randint(9, 14))
    ),
    lambda rng: f"postgres://user:{rng.choice(['password', 'secret', '<password>', '****'])}@{rng.word(3)}.invalid",
]
