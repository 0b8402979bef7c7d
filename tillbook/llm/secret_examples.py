"""Synthetic labelled training data for the secret tagger. All credentials are randomly generated."""

import random
import string
from collections.abc import Sequence

# Common key names for credentials and for non-secret settings.
SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key secret_key private_key "
    "client_secret auth auth_token access_token credential db_password aws_secret_access_key"
).split()
NON_SECRET_KEYS = (
    "name user host port path id version color url email date size mode run_id".split()
)
# Key-value assignment formats, and the prefixes of well-known token types.
ASSIGNMENT_TEMPLATES = (
    '%s = "|"',
    "%s = '|'",
    "%s=|",
    "%s: |",
    '"%s": "|",',
    "export %s=|",
    "--%s |",
)
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "hf_",
    "npm_",
    "AIza",
)
PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "<hidden>",
    "${VALUE}",
    "[SECRET]",
    "********",
    "",
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"

Example = tuple[str, str, str]


def generate_synthetic_examples(
    context_words: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate (prefix, secret, suffix) examples surrounded by words from ``context_words``.

    Most examples are negatives with an empty secret. They contain values that resemble secrets,
    such as numbers, addresses and identifiers.
    """
    generator = _ExampleGenerator(seed)
    words = list(context_words) or "the quick brown fox jumps over a lazy dog.".split()
    examples = []
    for _ in range(count):
        prefix, secret, suffix = (
            generator.with_secret()
            if generator.random() < 0.4
            else generator.harmless(words)
        )
        position = generator.randrange(len(words))
        separator = generator.choice(" \n")
        left = " ".join(words[max(position - generator.randrange(6), 0) : position])
        right = " ".join(words[position : position + generator.randrange(6)])
        examples.append((left + separator + prefix, secret, suffix + separator + right))
    return examples


class _ExampleGenerator(random.Random):
    def text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def number(self, min_length: int, max_length: int | None = None) -> str:
        return self.text(string.digits, min_length, max_length)

    def assignment(self, names: Sequence[str]) -> list[str]:
        name = self.choice([str.lower, str.lower, str.upper])(self.choice(names))
        return (self.choice(ASSIGNMENT_TEMPLATES) % name).split("|")

    def with_secret(self) -> Example:
        api_tokens = [
            self.choice(TOKEN_PREFIXES) + self.text(_ALPHANUMERIC, 20, 48),
            f"xoxb-{self.number(11)}-{self.number(12)}-{self.text(_ALPHANUMERIC, 24)}",
            "AKIA" + self.text(string.ascii_uppercase + "234567", 16),
            "eyJ" + ".".join(self.text(_ALPHANUMERIC + "-_", 20, 50) for _ in range(3)),
            self.text(_ALPHANUMERIC, 24, 64),
            self.text(_ALPHANUMERIC + "+/", 32, 64) + self.text("=", 0, 2),
            self.text(self.choice([_HEX, _HEX.upper()]), self.choice([32, 40, 64])),
        ]
        password = self.choice(_ALPHANUMERIC) + self.text(
            _ALPHANUMERIC + "!#$%&*", 6, 16
        )
        password += self.number(1)
        format_draw = self.random()
        if format_draw < 0.3:
            return (
                self.choice(["", "", "Authorization: Bearer "]),
                self.choice(api_tokens),
                "",
            )
        if format_draw < 0.4:
            scheme = self.choice(["postgres", "mysql", "https"])
            user = self.choice(NON_SECRET_KEYS)
            return f"{scheme}://{user}:", password, "@db.example.org/main"
        prefix, suffix = self.assignment(SECRET_NAMES)
        return prefix, self.choice([*api_tokens, *[password] * 4]), suffix

    def harmless(self, words: Sequence[str]) -> Example:
        word1, word2, word3 = (
            "".join(filter(str.isalpha, self.choice(words))) for _ in range(3)
        )
        value = self.choice(
            [
                self.number(1, 20),
                self.number(13, 19),
                f"+1 ({self.number(3)}) {self.number(3)}-{self.number(4)}",
                ".".join(self.number(1, 3) for _ in range(self.randint(2, 4))),
                f"{self.number(4)}-{self.number(2)}-{self.number(2)}T{self.number(2)}:00:00Z",
                "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12)),
                f"{word1}.{self.number(2)}@{word2}{self.number(0, 1)}.example.com",
                f"https://{word1}.example.org:{self.number(4)}/{word2}/{word3}?page={self.number(2)}",
                word1 + word2.title() + word3.title() + self.number(0, 2),
                self.choice([str.lower, str.upper, str.title])(
                    (word1 + word2 + word3) * 2
                ),
                f"{word1}_{word2}".upper(),
                "#" + self.text(_HEX, 6),
                f"{self.choice(SECRET_NAMES)} {word1} {word2}",
            ]
        )
        format_draw = self.random()
        if format_draw < 0.7:
            return (
                value + self.choice(string.punctuation) * self.choice([0, 0, 1, 3]),
                "",
                "",
            )
        if format_draw < 0.9:
            return value.join(self.assignment(NON_SECRET_KEYS)), "", ""
        return self.choice(PLACEHOLDERS).join(self.assignment(SECRET_NAMES)), "", ""
