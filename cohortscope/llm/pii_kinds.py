"""PII type definitions: candidate span patterns and the rules used by the labeling functions.

Checks are SQL expressions over a span's ``value``. Patterns use possessive quantifiers and anchored
starts so they run in linear time and do not overflow the stack on arbitrarily long text.
"""

from dataclasses import dataclass

from cohortscope.functions.sql import literal


@dataclass(frozen=True)
class SpanProposer:
    """Finds candidate spans matching ``pattern``, using the cheaper ``hint`` regex as a prefilter.

    If ``certain_if`` is set, spans that satisfy it become base spans and the rest are dropped.
    """

    pattern: str
    hint: str = "[0-9]"
    certain_if: str | None = None


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type.

    ``well_formed`` is a SQL format check, ``listed`` is a gazetteer regex, and ``cues`` matches
    context words preceding a span.
    """

    name: str
    proposers: tuple[SpanProposer, ...]
    well_formed: str
    listed: str
    cues: str


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches(pattern: str) -> str:
    return f"value RLIKE {literal(pattern)}"


# Gazetteers: common given names, titles, street suffixes, email TLDs, country calling codes,
# IBAN country codes, and well-known access key prefixes.
GIVEN_NAMES = _any_of(
    """Alice Ana Andrea Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel
    David Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria María
    Marie Mary Matthew Michael Miguel Monika Nicolas Patricia Paul Peter Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
)
TITLES = _any_of("Dr Dra Frau Herr Mlle Mme Mr Mrs Ms Mx Prof Sr Sra")
STREETS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Square Street Way"
)
MAIL_DOMAINS = _any_of("com de edu es eu fr gov io mx net org uk")
CALLING_CODES = _any_of("1 7 31 32 33 34 39 41 43 44 49 52 54 55 57 61 81 86 91")
IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
KEY_PREFIXES = _any_of("AIza AKIA ASIA ghp_ github_pat_ glpat- sk_live_ xoxb- xoxp-")

# Context words that indicate a non-PII value, and common placeholder values.
NEGATIVE_CUES = _any_of(
    "build checksum commit invoice isbn order release serial sku version"
)
PLACEHOLDERS = r"(?i)([0x*])\1{7}|changeme|placeholder|redacted"

# Sentence boundaries (including newlines, except line continuations) and list item separators.
SENTENCE_END = r"[.!?]\s|\n(?<![:=,]\n)(?<![:=,][ \r]\n)"
_SEPARATORS = r"""[\s,;/|*"'`-]*+"""
LIST_GAP = rf"\A{_SEPARATORS}{_any_of('and et o oder or ou und y')}?{_SEPARATORS}\z"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = f"""aggregate(
    transform(
        split(reverse({_DIGITS}), ''),
        (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"""
_MOD_97 = """aggregate(
    transform(
        split(replace(substr(value, 5) || left(value, 4), ' ', ''), ''),
        symbol -> int(conv(symbol, 36, 10))),
    0, (rest, number) -> (rest * IF(number > 9, 100, 10) + number) % 97) = 1"""
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AFTER_TITLE = rf"(?<=\b{TITLES}\.? )(?:{_CAPITALISED} )?"
_DIGIT_LETTER_PAIR = "(?:[0-9][A-Za-z]|[A-Za-z][0-9])"

PII_KINDS = (
    PiiKind(
        "email",
        (
            SpanProposer(
                rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                hint="@",
                certain_if="true",
            ),
            SpanProposer(
                rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
                hint=r"at[\])]",
            ),
        ),
        well_formed=_matches(r"[A-Za-z]{2}\z"),
        listed=rf"(?i)\b{MAIL_DOMAINS}\z",
        cues=_any_of("contact correo courriel email kontakt mail mailto write"),
    ),
    PiiKind(
        "ip",
        (
            SpanProposer(
                r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
                certain_if=_matches(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z"),
            ),
            SpanProposer(
                r"(?<![\w:])\p{XDigit}{4}(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
            ),
        ),
        well_formed=_matches(r"\.|::|(?::\w++){7}"),
        listed=r"(?i)\A(?:[23]\p{XDigit}{3}|fe80):",
        cues=_any_of("address adresse client host ip ipv4 ipv6 server"),
    ),
    PiiKind(
        "card",
        (
            SpanProposer(
                r"[0-9](?:[\x20-]?+[0-9])++",
                certain_if=f"IF(length({_DIGITS}) BETWEEN 16 AND 19, {_LUHN}, false)",
            ),
            SpanProposer(
                r"(?<![\w+-])3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}+(?![ -]?[0-9])"
            ),
        ),
        well_formed=_LUHN,
        listed=r"\A(?:2[2-7]|3[04-8]|4|5[1-5]|6[025])",
        cues=_any_of("amex card carte karte kreditkarte mastercard tarjeta visa"),
    ),
    PiiKind(
        "phone",
        (
            SpanProposer(
                r"\+[0-9][\x20().0-9-]+[0-9]",
                certain_if=f"length({_DIGITS}) BETWEEN 8 AND 15",
            ),
            SpanProposer(
                r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?\w)"
            ),
        ),
        well_formed=_matches(r"\A(?:\+[1-9]|\(?[2-9])"),
        listed=rf"\A\+{CALLING_CODES}",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
    ),
    PiiKind(
        "iban",
        (
            SpanProposer(
                r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
            ),
        ),
        well_formed=_MOD_97,
        listed=rf"\A{IBAN_COUNTRIES}",
        cues=_any_of("account compte cuenta iban konto"),
    ),
    PiiKind(
        "national_id",
        (SpanProposer(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),),
        well_formed="NOT " + _matches(r"\A(?:000|666|9)|-00-|-0000"),
        listed=r"\A(?!000|666)[0-7]",
        cues=_any_of("security ssn"),
    ),
    PiiKind(
        "secret",
        (
            SpanProposer(
                rf"(?<![\w-])(?=[\w-]{{12}})(?={KEY_PREFIXES}|[\w-]*?{_DIGIT_LETTER_PAIR})[\w-]++",
                hint="[0-9_]|A[KS]IA",
            ),
        ),
        well_formed="IF(size(array_distinct(split(value, ''))) < 6, false, NULL)",
        listed=rf"\A{KEY_PREFIXES}",
        cues=_any_of(
            "apikey bearer contraseña key passwd password passwort secret token"
        ),
    ),
    PiiKind(
        "name",
        (
            SpanProposer(
                rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_AFTER_TITLE}|{GIVEN_NAMES} ){_CAPITALISED}",
                hint=r"\p{Lu}",
            ),
        ),
        well_formed="IF(" + _matches(r"\A(\p{L}++) \1\z") + ", false, NULL)",
        listed=rf"\A{GIVEN_NAMES} ",
        cues=rf"(?:{TITLES}|{_any_of('dear name nom nombre signed')})",
    ),
    PiiKind(
        "address",
        (SpanProposer(rf"(?<![\w.,-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+"),),
        well_formed="IF(startswith(value, '0'), false, NULL)",
        listed=rf" {STREETS}\b",
        cues=_any_of("address adresse dirección lives ship"),
    ),
)
