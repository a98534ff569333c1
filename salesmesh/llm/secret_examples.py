"""Made-up lines that teach the secret tagger; no value in them was ever in use."""

from __future__ import annotations

import random

_HEX, _DIGITS = "0123456789abcdef", "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALNUM = _DIGITS + _UPPER + _UPPER.lower()
_NAMES = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "auth", "client_secret", "db_password", "access_key", "credentials", "private_key", "Bearer", "Authorization: Bearer"]
_JOINS = [" = ", "=", ": ", ":", ' = "', '="', '": "', "='", " "]
_SYLLABLES = ["an", "the", "tion", "er", "ist", "que", "lo", "ment", "und", "ra", "in", "el"]
_PLAIN = ["correct", "horse", "river", "window", "purple", "garden", "silver", "monkey", "winter", "coffee", "dragon", "little", "summer", "battle"]
_PROSE = ["required", "optional", "string", "expired", "of", "is", "the", "and", "for", "holder", "missing", "invalid", "authentication", "description", "responsibilities", "to", "information", "was"]


def _draw(rng: random.Random, letters: str, length: int) -> str:
    return "".join(rng.choices(letters, k=length))


def _words(rng: random.Random, most: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(0, most)))


def _secret(rng: random.Random) -> str:
    return rng.choice(
        [
            lambda: _draw(rng, _HEX, rng.choice([20, 28, 32, 40, 64])),
            lambda: _draw(rng, _ALNUM, rng.randint(16, 44)),
            lambda: _draw(rng, _ALNUM + "+/", rng.choice([24, 40, 44])) + "=" * rng.randint(0, 2),
            lambda: "AKIA" + _draw(rng, _UPPER + _DIGITS, 16),
            lambda: rng.choice(["ghp_", "sk-", "xoxb-", "pk_live_"]) + _draw(rng, _ALNUM, 30),
            lambda: ".".join("eyJ" + _draw(rng, _ALNUM, 20) for _ in range(3)),
        ]
    )()


def _letters(rng: random.Random) -> str:
    """A secret without digits."""
    return rng.choice(
        [
            lambda: "".join(rng.choices(_PLAIN, k=rng.randint(3, 5))),
            lambda: _draw(rng, _UPPER.lower(), rng.randint(16, 32)),
            lambda: _draw(rng, _UPPER + _UPPER.lower(), rng.randint(16, 44)),
            lambda: "".join(_draw(rng, rng.choice([_UPPER, _UPPER.lower()]), rng.randint(2, 7)) for _ in range(rng.randint(4, 9))),
        ]
    )()


def _harmless(rng: random.Random) -> str:
    def word() -> str:
        return _words(rng, 1) or "one"

    return rng.choice(
        [
            lambda: f"{word()}.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
            lambda: f"https://{word()}.example.org/{word()}/{rng.randint(1, 99999)}?page={rng.randint(1, 99)}",
            lambda: _draw(rng, _DIGITS, rng.choice([8, 10, 13, 16])),
            lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}",
            lambda: f"20{rng.randint(10, 29)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randint(10, 23)}:{rng.randint(10, 59)}",
            lambda: f"{word()}_{rng.randint(1, 9999)}.{rng.choice(['jpg', 'html', 'csv', 'py'])}",
            lambda: f"v{rng.randint(0, 20)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}-{rng.choice(['beta', 'rc1', 'final'])}",
            lambda: f"{word()}{rng.randint(1, 999)}",
            lambda: f"{rng.choice(_NAMES)}{rng.choice([' ', ' ', ': ', ' = '])}{rng.choice(_PROSE)} {word()}",
            lambda: "".join(w.title() for w in rng.choices(_PLAIN, k=rng.randint(2, 5))),
        ]
    )()


def example_lines(count: int, seed: int) -> list[tuple[str, list[tuple[int, int]]]]:
    """Lines of text with the (start, end) of each secret in them; about half hold one."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        text, spans = _words(rng, 6), []
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.45:
                lead = rng.choice(_NAMES) + rng.choice(_JOINS) if rng.random() < 0.8 else ""
                value = _letters(rng) if lead and rng.random() < 0.3 else _secret(rng)
                start = len(text) + 1 + len(lead)
                spans.append((start, start + len(value)))
                text = f"{text} {lead}{value}" + ('"' if lead.endswith('"') else "'" if lead.endswith("'") else "")
            else:
                lead = rng.choice(["", "", "id: ", "see ", "file = ", "date=", "name: "])
                text = f"{text} {lead}{_harmless(rng)}"
            text = f"{text}{rng.choice(['', '.', ','])} {_words(rng, 5)}"
        lines.append((text, spans))
    return lines
