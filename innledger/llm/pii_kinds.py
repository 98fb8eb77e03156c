"""PII kind definitions: candidate patterns, validators, and the gazetteers and context cues used by labelers."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one format of a PII kind. Several formats may share a ``name``.

    A candidate is the ``span`` group of a ``pattern`` match, or the whole match if there is no such group.
    ``trigger`` is a cheaper prefilter regex: texts that do not match it are skipped. ``check`` validates a
    candidate's digits, or returns None to discard the match. For a ``certain`` kind, passing validation is
    enough to report the span. The labelers use ``form`` (the expected format), ``starts`` (known prefixes),
    ``ends`` (known final words) and ``cues`` (context keywords).
    """

    name: str
    pattern: str
    trigger: str = "[0-9]"
    check: Callable[[str], bool | None] | None = None
    certain: bool = False
    form: str | None = None
    starts: tuple[str, ...] = ()
    ends: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool | None:
    digits = _extract_digits(text)[::-1]
    if not 13 <= len(digits) <= 19:
        return None
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in text[4:] + text[:4])) % 97
        == 1
    )


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in English, French, German, Italian and Spanish.
GIVEN_NAMES = """
    Alejandro Alessandro Alice Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles
    Chiara Claire Daniel David Elizabeth Emily Emma Francesco Francisco François Giovanni Giulia Giuseppe
    Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen
    Klaus Laura Linda Lucía Luis Lukas Manuel Marco Maria María Marie Mary Michael Michel Monika Nathalie
    Nicolas Pablo Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = _word_set("""
    anderson becker bernard bianchi brown davis doe dubois dupont durand esposito fernández ferrari fischer
    garcia garcía gonzález hoffmann johnson jones lefebvre leroy lópez martin martínez meyer miller moreau
    müller pérez petit ricci rodríguez romano rossi russo sánchez schmidt schneider schulz smith taylor
    wagner weber williams wilson
""")

# Preceding words that indicate a span is a reference number, version or digest.
NON_PII_CUES = _word_set(
    "build checksum commit digest hash invoice isbn md5 order serial sha1 sha256 sku version"
)

_EMAIL_CUES = _word_set("contact correo courriel email kontakt mail write")
_EMAIL_TLDS = _word_set("com de edu es eu fr gov info io it net org uk")
_PHONE_CUES = _word_set(
    "call cell fax handy mobile móvil phone portable tel tél telefon teléfono téléphone"
)
_IP_CUES = _word_set("address client host ip ipv4 ipv6 server")
_CARD_CUES = _word_set(
    "amex card carta carte credit karte kreditkarte mastercard tarjeta visa"
)
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CARD_PATTERN = r"\d{15,16}|\d{4}([ -])\d{4,6}(?:\1\d{4,5}){1,2}"
_KEY_CUES = _word_set("apikey bearer credential key passwd password secret token")
_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"

PII_KINDS = (
    PiiKind(
        "email",
        # The second alternative consumes a word with no domain in one pass, avoiding a retry from each character.
        r"(?P<span>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        trigger="@",
        certain=True,
        form=r"[^.].{0,63}@.+\.[A-Za-z]{2,}",
        ends=_EMAIL_TLDS,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        check=_is_ip,
        certain=True,
        form=r"[1-9]\d{0,2}(?:\.(?:0|[1-9]\d{0,2})){3}",
        starts=("10.", "172.", "192.168."),
        cues=_IP_CUES,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        check=_is_card,
        certain=True,
        form=_CARD_PATTERN,
        starts=_CARD_ISSUER_PREFIXES,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=_is_phone,
        certain=True,
        form=r"\+[1-9]\d{0,2} ?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,14}",
        starts=("+1", "+33", "+34", "+39", "+41", "+43", "+44", "+49", "+52"),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}",
        trigger=r"[\[(]at[\])]",
        form=r".+\W[A-Za-z]{2,}",
        ends=_EMAIL_TLDS,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        trigger=":[0-9A-Fa-f:]",
        form=r"(?:\w+:){7}\w+|\w{4}[\w:]*::[\w:]*",
        starts=("2001:", "2600:", "2a0", "fd", "fe80:"),
        cues=_IP_CUES,
    ),
    # Fallbacks: the patterns above merge a card or phone number with an adjacent number, which then fails validation.
    PiiKind(
        "card",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b",
        check=_is_card,
        form=_CARD_PATTERN,
        starts=_CARD_ISSUER_PREFIXES,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"(?<![\w+.(-])(?:(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}|\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4})(?![\w-])",
        form=r"(?:\+1 )?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\(?0(?:\D{0,2}\d){8,11}",
        starts=("(", "+1", "01", "02", "03", "06", "07"),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        form=r"(?:\w ?){15,34}",
        starts=("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PT"),
        cues=_word_set("account bank compte conto cuenta iban konto"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        form=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        cues=_word_set("security social ssn taxpayer"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}",
        form=r"(?:\D*\d){2}.*",
        starts=_KEY_PREFIXES,
        cues=_KEY_CUES,
    ),
    PiiKind(
        "secret",
        r"""[=:] ?["']?(?=[^\s0-9]{0,64}[0-9])(?P<span>[^\s"']{6,})""",
        trigger="[=:]",
        form=r"[^A-Za-z]*[A-Za-z].*",
        cues=_KEY_CUES,
    ),
    PiiKind(
        "secret",
        r"\bAKIA[A-Z0-9]{12,}",
        trigger="AKIA",
        form=r".{20}",
        starts=_KEY_PREFIXES,
        cues=_KEY_CUES,
    ),
    PiiKind(
        "name",
        # The lookahead allows overlapping word pairs, so a name is still matched after another capitalised word.
        rf"[A-ZÀ-ÖØ-Þ](?<!\w.)(?<=(?=(?P<span>{_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN}\b)).)",
        trigger="",
        starts=tuple(f"{name} " for name in GIVEN_NAMES),
        ends=FAMILY_NAMES,
        cues=_word_set(
            "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed signor signora"
        ),
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b",
        form=r"[1-9]\d{0,3}(?: \w+){2,3}",
        ends=_word_set("ave avenue boulevard drive lane place rd road square street"),
        cues=_word_set("address adresse dirección lives resides"),
    ),
)
