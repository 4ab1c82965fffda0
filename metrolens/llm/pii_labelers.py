"""PII detection rules for certain spans and ambiguous candidates, and the labelers that vote on the candidates."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PLACEHOLDER = r"(?i)xxxx|example|placeholder|changeme|your_|^\W*(\w)(?:\1|\W)*$"

# Gazetteers: common given names, street suffixes, card issuer prefixes, well-known key prefixes, mail providers.
GIVEN_NAMES = """
    ahmed alice anna carlos carmen claire daniel david elizabeth emma fatima hans james jane jean jennifer john jose
    juan julia klaus laura linda lucia lukas maria marie mary michael mohammed olivia patricia paul peter pierre priya
    robert sarah sophie thomas ursula william
""".split()
STREET_KINDS = "avenue ave boulevard blvd court drive lane place road rd square street st way".split()
CARD_ISSUERS = "34 37 4 51 52 53 54 55 6011 65".split()
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
# Context keywords indicating that the following number or code is not a personal identifier.
IMPERSONAL_CUES = frozenset(
    "build checksum commit hash invoice isbn md5 model order part release revision serial sha1 sha256 sku "
    "tracking version".split()
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(number)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_card(text: str) -> bool:
    return 12 <= len(_extract_digits(text)) <= 19 and passes_luhn(text)


def _is_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding from the @, since matching from every letter is quadratic on a long word."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _make_validated_finder(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


class CertainRule(NamedTuple):
    """A rule for PII identifiable by format alone. Only texts matching the ``trigger`` prefilter can contain it."""

    kind: str
    trigger: str
    find: Callable[[str], Iterator[tuple[int, int]]]


CERTAIN_RULES = (
    CertainRule("email", "@", _find_emails),
    CertainRule("ip", r"[0-9]\.[0-9]", _make_validated_finder(_IP, _is_ipv4)),
    CertainRule("card", "(?:[0-9][ -]?){12}", _make_validated_finder(_CARD, _is_card)),
    CertainRule(
        "phone",
        r"\+[0-9]",
        _make_validated_finder(
            _PHONE, lambda text: 9 <= len(_extract_digits(text)) <= 15
        ),
    ),
)


@dataclass(frozen=True)
class AmbiguousRule:
    """A rule whose ``pattern`` can produce false positives. Its first capture group, if any, is the candidate."""

    kind: str
    pattern: str
    cues: str
    typical: str | None = None
    untypical: str | None = None
    listed: str | None = None
    check: Callable[[str], bool] | None = None


_SECRET_CUES = "apikey auth bearer credential key passwd password pwd secret token"
AMBIGUOUS_RULES = (
    AmbiguousRule(
        "email",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+",
        cues="contact email mail reach write",
        typical=r"\W[a-z]{2,6}$",
        listed=rf"\b(?:{'|'.join(MAIL_PROVIDERS)})\b",
    ),
    AmbiguousRule(
        "ip",
        r"\b(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b",
        cues="address client host ip ipv6",
        check=_is_ipv6,
    ),
    AmbiguousRule(
        "card",
        r"\b[0-9](?:[ -]?[0-9]){12,18}\b",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        typical=r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$",
        listed=f"^(?:{'|'.join(CARD_ISSUERS)})",
        check=passes_luhn,
    ),
    AmbiguousRule(
        "phone",
        r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}\b",
        cues="call cell fax mobile phone tel telefon teléfono telephone téléphone",
        typical=r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$",
        untypical=r"^\D*(?:\d\D*){0,8}$",
    ),
    AmbiguousRule(
        "national_id",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        cues="security social ssn taxpayer",
        check=_is_social_security_number,
    ),
    AmbiguousRule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account bank compte cuenta iban konto",
        check=_is_iban,
    ),
    AmbiguousRule(
        "secret",
        r"[\w+/-]{20,}=*",
        cues=_SECRET_CUES,
        # Digits interleaved with letters. Plain hex is just as likely to be a digest, so it is classified by context.
        typical=r"^(?![0-9a-f]+$)(?:\D*+\d++(?=\D)){4}",
        untypical=r"^[\w-][a-z_/-]*$|^[^/]*/[a-z-]+/",
        listed=f"^(?:{'|'.join(KEY_PREFIXES)})",
    ),
    AmbiguousRule(
        "secret",
        r"""(?i)(?:api_?key|passwd|password|pwd|secret|token)["']? ?[:=] ?["']?([^\s"']{6,})""",
        cues=_SECRET_CUES,
        typical=r"\d[A-Za-z]",
        untypical=r"^[$<{%]|\(",
    ),
    AmbiguousRule(
        "name",
        r"\b[A-Z][a-z]+ [A-Z][a-z]+\b",
        cues="dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed",
        listed=f"(?i)^(?:{'|'.join(GIVEN_NAMES)}) ",
    ),
    AmbiguousRule(
        "address",
        r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b",
        cues="address deliver lives resides ship",
        listed=f"(?i) (?:{'|'.join(STREET_KINDS)})$",
    ),
    AmbiguousRule(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacida nacido née",
    ),
)


class Candidate(NamedTuple):
    """A match of ``AMBIGUOUS_RULES[source]`` with its surrounding context."""

    source: int
    start: int
    text: str
    before: str
    after: str

    @property
    def rule(self) -> AmbiguousRule:
        return AMBIGUOUS_RULES[self.source]

    @property
    def end(self) -> int:
        return self.start + len(self.text)

    @property
    def context(self) -> set[str]:
        return set(re.findall(r"[^\W_]+", self.before.lower())[-_CONTEXT_WORDS:])

    @property
    def is_announced(self) -> bool:
        """Whether one of the rule's cues closely precedes the match. False for placeholders and atypical formats."""
        is_plausible = not self.matches(_PLACEHOLDER) and not self.matches(
            self.rule.untypical
        )
        return is_plausible and not self.context.isdisjoint(self.rule.cues.split())

    def matches(self, pattern: str | None) -> bool:
        return bool(pattern and re.search(pattern, self.text))


def find_candidates(rule_index: int, text: str) -> Iterator[Candidate]:
    for match in re.finditer(AMBIGUOUS_RULES[rule_index].pattern, text, re.ASCII):
        start, end = match.span(match.lastindex or 0)
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        if not before[-1:].isalnum() and not after[:1].isalnum():
            yield Candidate(rule_index, start, text[start:end], before, after)


class Labeler(NamedTuple):
    """A labeling function that votes 1 (PII), -1 (not PII) or 0 (abstain). ``trust`` is its prior accuracy."""

    name: str
    trust: float
    vote: Callable[[Candidate], int]


LABELERS = (
    Labeler(
        "layout",
        0.85,
        lambda cand: -cand.matches(cand.rule.untypical)
        or +cand.matches(cand.rule.typical),
    ),
    Labeler(
        "checksum",
        0.95,
        lambda cand: 2 * cand.rule.check(cand.text) - 1 if cand.rule.check else 0,
    ),
    Labeler("placeholder", 0.95, lambda cand: -cand.matches(_PLACEHOLDER)),
    Labeler("gazetteer", 0.8, lambda cand: +cand.matches(cand.rule.listed)),
    Labeler("personal_context", 0.85, lambda cand: +cand.is_announced),
    Labeler(
        "impersonal_context", 0.95, lambda cand: -bool(cand.context & IMPERSONAL_CUES)
    ),
)
