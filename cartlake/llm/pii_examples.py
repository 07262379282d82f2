"""Labeled sentences that the default model for personal data learns from. Every value in them is made up.

A value appears after words that announce personal data, after words that announce something harmless of the same
shape, or in plain prose, where only its format can decide.
"""

import random
import string
from typing import NamedTuple


class _FormatFamily(NamedTuple):
    """Format templates and context prefixes for one kind of PII.

    In a template, ``#`` is a digit, ``%`` a hex digit, ``~`` a word and ``^`` a capitalized word.
    """

    kind: str
    telling_formats: tuple[str, ...]
    ambiguous_formats: tuple[str, ...]
    personal_leads: tuple[str, ...]
    harmless_leads: tuple[str, ...]


_FORMAT_FAMILIES = (
    _FormatFamily(
        "account",
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
        (
            "########",
            "##########",
            "#############",
            "###-#-##-######-#",
            "## ### ### ###",
            "####################",
        ),
        (
            "card number",
            "my account is",
            "Visa",
            "Konto",
            "carte bancaire",
            "tarjeta",
            "passport no.",
        ),
        (
            "order",
            "tracking number",
            "ISBN",
            "serial no.",
            "invoice",
            "timestamp",
            "Bestellung",
            "pedido",
        ),
    ),
    _FormatFamily(
        "local_phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### #######",
        ),
        ("### ### ####",),
        (
            "call me on",
            "phone:",
            "Tel.",
            "mobile",
            "fax",
            "téléphone",
            "Telefon",
            "teléfono",
        ),
        ("part", "order", "SKU", "ticket", "total", "commande"),
    ),
    _FormatFamily(
        "national_id",
        ("###-##-####",),
        ("### ## ####",),
        ("SSN", "social security number", "taxpayer id"),
        ("part", "ticket", "model", "invoice"),
    ),
    _FormatFamily(
        "birth_date",
        (),
        ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "#/#/19##"),
        (
            "born on",
            "date of birth:",
            "DOB",
            "geboren am",
            "date de naissance",
            "fecha de nacimiento",
        ),
        ("released", "version of", "invoice date", "updated"),
    ),
    _FormatFamily(
        "ipv6",
        (
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%%",
            "2%%%:%%%%:%%:%::%",
        ),
        ("##:##:##", "#:##:##:##"),
        (),
        ("time", "duration", "build"),
    ),
    _FormatFamily(
        "spelled_email",
        ("~ [at] ~ [dot] com", "~.~(at)~.org", "~ (at) ~ (dot) net", "~[at]~.de"),
        (),
        ("write to", "mail:", "contact"),
        (),
    ),
    _FormatFamily(
        "address",
        ("### ^ Street", "## ^ ^ Avenue", "#### ^ Road", "# ^ Lane", "### ^ Blvd"),
        ("# ^ Drive", "#### ^ Court"),
        ("lives at", "my address is", "home:"),
        ("model", "version", "released"),
    ),
)

_FILLER_WORDS = "the of and to in is that with for was le la des et der die und von el los que".split()
_UNITS = ("bytes", "km", "USD", "EUR", "ms", "%")
_ENDINGS = ("", "", "", ".", ",", "!", ")")


def generate_labeled_sentences(n_sentences: int, seed: int = 0) -> list[dict]:
    """Records with a ``text`` and the ``spans`` (``kind``, ``start``, ``end``) of the personal data in it."""
    rng = random.Random(seed)
    records = []
    for _ in range(n_sentences):
        kind, prefix, value, suffix, is_pii = (
            _generate_iban_example(rng)
            if rng.random() < 0.1
            else _generate_example(rng)
        )
        before = f"{_random_filler_text(rng)} {prefix}".lstrip()
        span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
        records.append(
            {
                "text": f"{before}{value}{suffix} {_random_filler_text(rng)}".rstrip(),
                "spans": [span] * is_pii,
            }
        )
    return records


def _generate_example(rng: random.Random) -> tuple[str, str, str, str, bool]:
    family = rng.choices(
        _FORMAT_FAMILIES,
        [
            len(entry.telling_formats + entry.ambiguous_formats)
            for entry in _FORMAT_FAMILIES
        ],
    )[0]
    template = rng.choice(family.telling_formats + family.ambiguous_formats)
    prefix = ""
    suffix = rng.choice(_ENDINGS)
    is_pii = template in family.telling_formats
    context_sample = rng.random()
    if context_sample < 0.25 and family.personal_leads:
        prefix = rng.choice(family.personal_leads) + " "
        is_pii = True
    elif 0.25 <= context_sample < 0.5 and family.harmless_leads:
        prefix = rng.choice(family.harmless_leads) + " "
        is_pii = False
    elif 0.5 <= context_sample < 0.56 and template.endswith("#"):
        suffix, is_pii = " " + rng.choice(_UNITS), False
    elif 0.56 <= context_sample < 0.62 and template.startswith("#"):
        prefix = _random_word(rng) + rng.choice(("_", "/", "=", ""))
        is_pii = False
    elif 0.62 <= context_sample < 0.66 and template.endswith("#"):
        suffix = rng.choice(("_", "/", "x")) + _random_word(rng)
        is_pii = False
    return family.kind, prefix, _fill_format(template, rng), suffix, is_pii


def _generate_iban_example(rng: random.Random) -> tuple[str, str, str, str, bool]:
    country, n_digits = rng.choice(
        (("DE", 18), ("ES", 20), ("FR", 23), ("AT", 16), ("BE", 12))
    )
    account, is_valid = _fill_format("#" * n_digits, rng), rng.random() < 0.6
    check_digits = (
        98
        - int(account + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    value = f"{country}{check_digits if is_valid else (check_digits + rng.randint(1, 90)) % 97:02}{account}"
    if rng.random() < 0.5:
        value = " ".join(value[start : start + 4] for start in range(0, len(value), 4))
    return (
        "iban",
        rng.choice(("", "IBAN " if is_valid else "serial ")),
        value,
        rng.choice(_ENDINGS),
        is_valid,
    )


def _fill_format(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).capitalize(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _random_filler_text(rng: random.Random) -> str:
    return " ".join(
        rng.choice((rng.choice(_FILLER_WORDS), _random_word(rng)))
        for _ in range(rng.randint(0, 6))
    )
