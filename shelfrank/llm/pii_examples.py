"""Generate labelled training examples by injecting synthetic PII and hard negatives into an unlabelled corpus."""

import re
import string
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from random import Random

from shelfrank.llm.pii_patterns import Span, passes_luhn

# Cue phrases for each PII kind. Those under None introduce hard negatives: values that only resemble PII.
_CUE_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "My name is {}.",
        "Name: {},",
        "signed by {}",
        "Regards, {}.",
        "Herr {}",
        "Frau {}",
        "Madame {}",
        "Monsieur {}",
        "Señor {}",
        "Señora {}",
        "His name is {},",
        "Her name is {}.",
        "whose name is {},",
    ),
    "email": ("{}", "write to {}", "Email: {}", "<{}>"),
    "ip": ("{}", "from {}", "host {}"),
    "card": ("{}", "card {}", "paid with {}"),
    "phone": ("{}", "call {}", "Phone: {}", "Tel. {}", "call me on {}"),
    "account": (
        "account {}",
        "account number {}",
        "IBAN {}",
        "SSN {}",
        "SSN: {}",
        "passport {}",
        "passport number {}",
    ),
    "secret": (
        'token = "{}"',
        'TOKEN = "{}"',
        "token: {}",
        "password: {}",
        'password = "{}"',
        "api_key={}",
        'API_KEY="{}"',
        'secret = "{}"',
        "secret: {}",
        "Bearer {}",
    ),
    None: (
        "{}",
        "{}",
        "{}",
        "{},",
        "{}.",
        "({})",
        '"{}"',
        "in {}",
        "the {}",
        "is {}",
        "by {}",
        "order {}",
        "number {}",
        "version {}",
        "commit {}",
        "Title: {}",
        "size = {}",
        'label = "{}"',
    ),
}
# Placeholders: 9 is a digit, a is a lowercase letter, A is an uppercase letter, x is a hex digit, * is any of these.
_VALUE_FORMATS = {
    "email": ("aaaa@aaaaaaa.aaa", "aaaaa.99@aaaa9.aaaaaaa.aaa", "a.aaaaaa@aaaaa.aa"),
    "ip": ("199.99.9.199", "99.199.199.99", "9.99.199.9"),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "(999) 999-9999",
        "999-999-9999",
    ),
    "account": ("999-99-9999", "AA99999999999999999999", "9999999999", "A99999999"),
    "secret": ("x" * 32, "x" * 40, "*" * 12, "*" * 24, "AAAA" + "A9" * 8),
    None: (
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "9.9.9",
        "9999-99-99",
        "9" * 10,
        "9" * 16,
        "x" * 8,
        "x" * 40,
        "aaaaa",
    ),
}
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
# Characters from caseless scripts: Chinese, Arabic, Hebrew and Devanagari.
_CASELESS_SCRIPTS = tuple(
    "".join(map(chr, range(first, last + 1)))
    for first, last in (
        (0x4E00, 0x4FFF),
        (0x0627, 0x063A),
        (0x05D0, 0x05EA),
        (0x0915, 0x0939),
    )
)
# Particles are part of a name when they precede a surname, and are ordinary words otherwise.
NAME_PARTICLES = (
    "van",
    "van der",
    "van den",
    "von",
    "de",
    "de la",
    "del",
    "da",
    "dos",
    "di",
    "du",
    "bin",
    "ibn",
    "al",
)

# (prefix, value, kind, suffix)
_Mention = tuple[str, str, str | None, str]


def generate_synthetic_examples(
    excerpts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_examples`` texts with their spans. Skip excerpts with digits or an @, which may be unlabelled PII."""
    rng = Random(seed)
    base_texts = [text.split(" ") for text in excerpts if not re.search("[0-9@]", text)]
    corpus_vocab = {
        word for text in excerpts for word in re.findall(r"\w+", text.lower())
    }
    for i in range(num_examples):
        words = base_texts[i % len(base_texts)] if base_texts else []
        words = words + [_generate_word(rng) for _ in range(30 - len(words))]
        # Augment non-PII text with unseen words, other scripts and repetition so these alone do not predict a name.
        if rng.random() < 0.1:
            words = _to_pseudo_language(words, rng)
        if rng.random() < 0.1:
            repeated_word = rng.choice([str.lower, str.capitalize])(
                rng.choice([*words[:1], _generate_word(rng)])
            )
            words.insert(
                rng.randint(0, len(words)),
                " ".join([repeated_word] * rng.randint(2, 8)),
            )
        if rng.random() < 0.1:
            words += words[-rng.randint(2, 12) :]
        mentions: list[_Mention] = [("", word, None, "") for word in words]
        for _ in range(3):
            for mention in _generate_mentions(rng, corpus_vocab):
                mentions.insert(rng.randint(0, len(mentions)), mention)
        text, spans = "", []
        for prefix, value, kind, suffix in mentions:
            if kind:
                spans.append(
                    Span(
                        len(text) + len(prefix),
                        len(text) + len(prefix) + len(value),
                        kind,
                    )
                )
            text += f"{prefix}{value}{suffix} "
        yield text, spans


def _generate_mentions(rng: Random, corpus_vocab: set[str]) -> list[_Mention]:
    """Generate a value with its cue phrase.

    Proper nouns may also repeat without a cue, so the kind of a repeat can only be inferred from other mentions.
    """
    kind = rng.choice([*_CUE_TEMPLATES, "name", "name", None, None, None, None])
    prefix, suffix = rng.choice(_CUE_TEMPLATES[kind]).split("{}")
    if kind == "name" or (kind is None and rng.random() < 0.5):
        casing = rng.choice(["capital", "capital", "lower", "caseless"])
        script = rng.choice(_CASELESS_SCRIPTS) if casing == "caseless" else ""
        # Without capitalization the end of a name is ambiguous. Prefer redacting an extra word to leaking a surname.
        num_parts = rng.choice([1, 2] if casing == "capital" else [1, 2, 2, 2])
        parts = [
            _generate_word(rng, script, corpus_vocab).capitalize()
            for _ in range(num_parts)
        ]
        particles = (
            [rng.choice(NAME_PARTICLES)] if not script and rng.random() < 0.2 else []
        )
        value = " ".join([*parts[:-1], *particles, parts[-1]])
        if casing == "lower":
            prefix = rng.choice([prefix, prefix.lower()])
            value = value.lower()
            parts = [*map(str.lower, parts)]
        mentions = [
            (prefix, value, kind, "" if kind and rng.random() < 0.25 else suffix)
        ]
        num_repeats = rng.randint(4, 30) if rng.random() < 0.03 else rng.randint(0, 3)
        # Teach the model that a word can precede every repeat of a name without being part of it.
        repeat_prefix = (
            f"{_generate_word(rng)} "
            if casing == "capital" and rng.random() < 0.5
            else ""
        )
        for repeat_suffix in rng.choices(["", "", ".", ","], k=num_repeats):
            part = rng.choice(parts)
            mentions.append(
                (
                    repeat_prefix,
                    rng.choice([value, part, part, part.lower(), part.capitalize()]),
                    kind,
                    repeat_suffix,
                )
            )
        return mentions + [
            ("", particle, None, "") for particle in particles if rng.random() < 0.5
        ]
    while True:
        value_format = "9" * 16 if kind == "card" else rng.choice(_VALUE_FORMATS[kind])
        value = "".join(
            rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in value_format
        )
        if value_format != "9" * 16 or passes_luhn(value) == (kind == "card"):
            return [(prefix, value, kind, suffix)]


def _to_pseudo_language(words: list[str], rng: Random) -> list[str]:
    """Replace each distinct word with a consistent pseudo-word, sometimes using a caseless script."""
    script = rng.choice(_CASELESS_SCRIPTS) if rng.random() < 0.4 else ""
    replacements = defaultdict(lambda: _generate_word(rng, script))

    def replace_word(match: re.Match) -> str:
        replacement = replacements[match[0].lower()]
        return replacement.capitalize() if match[0].istitle() else replacement

    return [re.sub(r"\w+", replace_word, word) for word in words]


def _generate_word(
    rng: Random, script: str = "", excluded_words: Container[str] = ()
) -> str:
    """Generate a pseudo-word not in ``excluded_words``, so that corpus words are not learned as names."""
    first_chars, second_chars = (
        (script, script) if script else ("bdfgklmnprstvz", "aeiou")
    )
    while True:
        word = "".join(
            rng.choice(first_chars) + rng.choice(second_chars)
            for _ in range(rng.randint(2, 4))
        )
        if word not in excluded_words:
            return word
