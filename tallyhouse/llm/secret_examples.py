"""Generate synthetic training data for the secret tagger, since real secrets cannot be shared or retained.

Random strings in publicly known credential formats, along with benign look-alikes (hard negatives),
are inserted into snippets of corpus text. None of them is a real credential.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "urlsafe": _ALPHANUMERIC + "-_",
    "typed": _ALPHANUMERIC + 2 * string.digits + "!#$%&*",
}

# Template syntax: {hex:8-12} is a random string, {a|b} a random choice, {word} a corpus word, and «» delimit a secret.
_KEY_TEMPLATE = "«{{mixed:20-48}|{hex:24-64}|{base64:28-44}|{base64:42}==|{urlsafe:24-48}|{upper:16-40}}»"
_KEY_NAME_TEMPLATE = "{token|secret|api_key|apiKey|access_key|client_secret|auth|credential|private_key|SECRET_KEY|X-Api-Key}"
_PASSWORD_NAME_TEMPLATE = "{password|Password|passwd|pwd|pass|passphrase|DB_PASSWORD|Passwort|Kennwort|mot de passe|contraseña}"
_ASSIGNMENT_TEMPLATE = "{=| = |: |:}"
_VENDOR_TOKEN_TEMPLATE = (
    "«{{ghp|gho|ghs|npm|hf}_{mixed:34-36}|glpat-{urlsafe:20}|{xoxb|xoxp}-{digit:11-13}-{digit:11-13}-{mixed:24}"
    "|{sk|rk}_{live|test}_{mixed:24-34}|sk-{mixed:32-48}|AIza{urlsafe:35}|{AKIA|ASIA}{upper:16}"
    "|eyJ{urlsafe:17-33}.eyJ{urlsafe:30-80}.{urlsafe:43}}»"
)
_SECRET_TEMPLATES = (
    _VENDOR_TOKEN_TEMPLATE,
    f"{{{{WORD}}|{{WORD}}_{{WORD}}|--{{word}}}}={_VENDOR_TOKEN_TEMPLATE}",
    f"{{{{word}}|{_KEY_NAME_TEMPLATE}}}{_ASSIGNMENT_TEMPLATE}{{{_VENDOR_TOKEN_TEMPLATE}|\"{_VENDOR_TOKEN_TEMPLATE}\"|'{_VENDOR_TOKEN_TEMPLATE}'}}",
    f"{_KEY_NAME_TEMPLATE}{_ASSIGNMENT_TEMPLATE}{{{_KEY_TEMPLATE}|\"{_KEY_TEMPLATE}\"|'{_KEY_TEMPLATE}'}}",
    f'"{_KEY_NAME_TEMPLATE}": "{_KEY_TEMPLATE}"',
    f"{_PASSWORD_NAME_TEMPLATE}{{{_ASSIGNMENT_TEMPLATE}| is }}{{«{{typed:8-20}}»|\"«{{typed:8-20}}»\"|'«{{typed:8-20}}»'}}",
    f"{{Authorization: |}}{{Bearer|Basic}} {_KEY_TEMPLATE}",
    "{postgres|mysql|mongodb|redis|amqp|https}://{word}:«{mixed:8-24}»@{word}.example.com{:{digit:4}|}/{word}",
    "-----BEGIN {RSA |EC |}PRIVATE KEY-----\n«{base64:64}»\n«{base64:64}»\n«{base64:20-60}=»\n"
    "-----END PRIVATE KEY-----",
)
_BENIGN_TEMPLATES = (
    "",
    "{{word}{word}{word}|{word}_{word}_{word}|{word}-{word}|get{Word}{Word}{Word}|{WORD}{WORD}|{word}{digit:1-4}}",
    "{commit|sha256:|md5|checksum =|revision|etag:|} {{hex:7-12}|{hex:32}|{hex:40}|{hex:64}}",
    "{id=|uuid: |request |}{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "https://{word}.example.org{:{digit:4}|}/{word}/{{digit:3-8}|{word}.html}{?page={digit:1-3}|}",
    "{word}{.|_|}{{digit:1-3}|{word}}@{word}{digit:0-1}.example.{com|org|net}",
    "{{digit:8-19}|+{digit:1-2} ({digit:3}) {digit:3}-{digit:4}|{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}}",
    "{{digit:4}-{digit:2}-{digit:2}T{digit:2}:{digit:2}:{digit:2}Z|v{digit:1}.{digit:1-2}|DE{digit:20}|x86_64|UTF-8}",
    f"{{{_KEY_NAME_TEMPLATE}|{_PASSWORD_NAME_TEMPLATE}}}{_ASSIGNMENT_TEMPLATE}"
    + '{None|null|""|<your {word}>|$SECRET_KEY|os.environ|get_{word}()|****}',
    "{{WORD}|{WORD}_{WORD}|--{word}}={{word}|{word}_{word}_{digit:1-4}|/{word}/{word}}",
    f"{{the|your|a|}} {{{_KEY_NAME_TEMPLATE}|{_PASSWORD_NAME_TEMPLATE}|bearer|basic|key}} {{is |}}{{word}}",
    f"{{{{word}}|name|user|host|title}}{_ASSIGNMENT_TEMPLATE}{{{{word}}|\"{{word}}\"|'{{word}} {{word}}'|{{digit:1-6}}|true}}",
    "{/usr|/var|.}/{word}/{word}{digit:0-2}/{word}.{py|txt|json}",
    "-----BEGIN CERTIFICATE-----\n{base64:64}\n{base64:20-60}=\n-----END CERTIFICATE-----",
)
_SECRET_PATHS = (
    "",
    "",
    "",
    ".env",
    "settings.py",
    "config.yml",
    "app.json",
    "notes.txt",
)
_BENIGN_PATHS = (
    "",
    "",
    "",
    "README.md",
    "index.html",
    "main.py",
    "app.json",
    "notes.txt",
)
_INNERMOST_PLACEHOLDER = re.compile(r"\{([^{}]*)\}")


class Example(NamedTuple):
    """A labelled text with the (start, end) code point offsets of its secrets and an optional file path."""

    text: str
    secrets: Sequence[tuple[int, int]]
    path: str = ""


def _render_template(template: str, words: Sequence[str], rng: Random) -> str:
    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices(_ALPHABETS[alphabet], k=rng.randint(min_length, max_length))
        )

    def expand_placeholder(match: re.Match) -> str:
        placeholder = match[1]
        if "|" in placeholder:
            return rng.choice(placeholder.split("|"))
        if placeholder.lower() == "word":
            word = rng.choice(words) if words else generate_string("lower", 2, 10)
            return {"word": word.lower(), "Word": word.title(), "WORD": word.upper()}[
                placeholder
            ]
        alphabet, length_range = placeholder.split(":")
        return generate_string(
            alphabet, int(length_range.split("-")[0]), int(length_range.split("-")[-1])
        )

    while "{" in template:
        template = _INNERMOST_PLACEHOLDER.sub(expand_placeholder, template)
    return template


def generate_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, about 40% with a secret. ``background_texts`` must not contain secrets."""
    rng, examples = Random(seed), []
    for _ in range(count):
        has_secret = rng.random() < 0.4
        use_corpus_text = background_texts and rng.random() < 0.9
        background = (
            rng.choice(background_texts)
            if use_corpus_text
            else _render_template("{Word} {word}, {word} {word}.", (), rng)
        )
        words = background.split(" ")
        insert_index = rng.randint(0, len(words))
        template = (
            rng.choice(_SECRET_TEMPLATES if has_secret else _BENIGN_TEMPLATES)
            + "{ | | |\n|\n|. |, |;\n}"
        )
        text = " ".join(words[:insert_index]) + rng.choice(" \n")
        secrets = []
        for index, part in enumerate(
            re.split(
                "[«»]",
                _render_template(template, re.findall(r"[^\W\d_]+", background), rng),
            )
        ):
            if index % 2:
                secrets.append((len(text), len(text) + len(part)))
            text += part
        path = rng.choice(_SECRET_PATHS if has_secret else _BENIGN_PATHS)
        examples.append(Example(text + " ".join(words[insert_index:]), secrets, path))
    return examples
