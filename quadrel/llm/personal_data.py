"""Detect PII with built-in Spark string functions. All functions take and return SQL expression strings."""

from dataclasses import dataclass

from quadrel.functions.sql_text import literal, literals


@dataclass(frozen=True)
class ScriptNames:
    """Name lists and patterns for one writing system. Tuples are ordered (female, male)."""

    pattern: str
    given_names: tuple[str, str]
    family_endings: tuple[str, str]
    female_given_pattern: str
    female_family_pattern: str
    consonants: str
    vowels: str


# Common given names, family name suffixes, and the letters used to generate synthetic family names.
SCRIPTS = (
    ScriptNames(
        r"\p{IsCyrillic}",
        (
            "анна валентина галина дарья екатерина елена ирина людмила мария наталья ольга светлана татьяна юлия",
            "александр алексей андрей борис виктор владимир дмитрий иван игорь михаил николай павел сергей юрий",
        ),
        ("нова лева кина вская", "нов лев кин вский"),
        "[ая]$",
        "[ая]$",
        "бвгдзклмнпрст",
        "аеиоу",
    ),
    ScriptNames(
        r"\p{IsGreek}",
        (
            "αναστασία βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία χριστίνα",
            "αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος",
        ),
        ("κίδου λάκη νοπούλου", "κίδης λάκης νόπουλος"),
        "[^ςσ]$",
        "[^ςσ]$",
        "βγδκλμνπρτφχ",
        "αειο",
    ),
    ScriptNames(
        r"\p{L}",
        (
            "alice anna barbara camille carmen charlotte claire elena elizabeth emily emma hannah ingrid isabel jane "
            "jennifer julia karen laura linda lisa lucía margaret maria marie maría mary monika nathalie olivia "
            "patricia priya sabine sarah sophie susan",
            "ahmed andreas antonio carlos charles daniel david françois george hans jacques james javier john joseph "
            "josé juan klaus luis matthew michael miguel nicolas paul pedro peter philippe pierre richard robert "
            "stefan steven thomas william wolfgang",
        ),
        ("ley mann ndez reau son ton", "ley mann ndez reau son ton"),
        "a$",
        "(?!)",
        "bcdfghklmnprstv",
        "aeiou",
    ),
)
GIVEN_NAMES = [
    name for script in SCRIPTS for names in script.given_names for name in names.split()
]
# Titles that precede a name, ordered (female, male). TITLES also includes the gender-neutral ones.
GENDERED_TITLES = (
    "Frau Madame Miss Mme Mrs Ms Señora Sra Κυρία Госпожа".split(),
    "Herr Monsieur Mr Señor Κύριος Господин".split(),
)
TITLES = [*GENDERED_TITLES[0], *GENDERED_TITLES[1], "Dr", "Prof"]
# Self-introduction phrases and surname particles.
INTRODUCTIONS = (
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "mein name ist",
    "my name is",
    "ονομάζομαι",
    "меня зовут",
)
SURNAME_PARTICLES = ("da", "de", "de la", "del", "di", "van", "van der", "von")
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "TR",
    27: "FR GR IT",
    28: "HU PL",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_WORD_CHARS = r"\p{L}\p{N}"
# Identifier regexes, in order of match priority.
IDENTIFIER_PATTERNS = {
    "email": rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,127}}+@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    "iban": "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
}
COUNTRY_CODE = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?"

_CAPITALISED = r"\p{Lu}\p{L}{1,40}+"
_NUMERIC_IDENTIFIER = "|".join(
    pattern for kind, pattern in IDENTIFIER_PATTERNS.items() if kind != "email"
)
# The lookaheads reject most words before the long alternations are evaluated.
_IDENTIFIER = (
    rf"{IDENTIFIER_PATTERNS['email']}|(?=[\d+(]|[A-Z]{{2}}\d)(?:{_NUMERIC_IDENTIFIER})"
)
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? )"
_NAME_PREFIX = rf"(?:{_TITLE}{{1,3}}|(?<=(?iu:{'|'.join(INTRODUCTIONS)}) ))"
_FIRST_NAME = rf"({_CAPITALISED}) (?=\p{{Lu}})"
_LAST_NAME = rf"(?:\p{{Lu}}\. )?(?:(?:{'|'.join(SURNAME_PARTICLES)}) )?(?:\p{{Lu}}['’])?{_CAPITALISED}(?:-{_CAPITALISED})?"
_PERSON = (
    rf"(?=\p{{Lu}})(?:{_NAME_PREFIX}(?:{_FIRST_NAME})?"
    rf"|(?={_CAPITALISED} {_LAST_NAME})(?:(?iu:{'|'.join(GIVEN_NAMES)}) ){{1,2}}){_LAST_NAME}"
)


def _whole_word_pattern(*patterns: str) -> str:
    return literal(rf"(?<![{_WORD_CHARS}])(?:{'|'.join(patterns)})(?![{_WORD_CHARS}])")


def may_contain_personal_data(text: str) -> str:
    """Check whether the text contains a match for an identifier or full name pattern."""
    return f"coalesce({text} RLIKE {_whole_word_pattern(_IDENTIFIER, _PERSON)}, false)"


def extract_name_tokens(text: str) -> str:
    """Extract lowercase tokens from names that follow a title or introduction, or start with a known given name."""
    full_names = f"array_join(regexp_extract_all({text}, {_whole_word_pattern(_PERSON)}, 0), ' ')"
    stop_words = literals(
        ["", *" ".join([*TITLES, *SURNAME_PARTICLES]).lower().split()]
    )
    return f"array_except(split(lower({full_names}), {literal("[ .'’-]+")}), array({stop_words}))"


def extract_first_names(text: str, name_tokens: str) -> str:
    """Extract lowercase first names by prefix: a ``female`` title, a ``male`` title, or any prefix (``anywhere``)."""

    def extract_after(prefix: str) -> str:
        return f"transform(regexp_extract_all({text}, {_whole_word_pattern(prefix + _FIRST_NAME + _LAST_NAME)}), one -> lower(one))"

    female, male = (
        extract_after(rf"(?:{'|'.join(titles)})\.? {_TITLE}{{0,2}}")
        for titles in GENDERED_TITLES
    )
    return f"if(size({name_tokens}) > 0, struct({female} AS female, {male} AS male, {extract_after(_NAME_PREFIX)} AS anywhere), NULL)"


def extract_mentions(text: str, name_tokens: str) -> str:
    """Extract candidate PII mentions in order: identifiers, plus capitalised words if ``name_tokens`` is non-empty."""
    return _branch_on_names(f"regexp_extract_all({text}, {{}}, 0)", name_tokens)


def split_on_mentions(text: str, name_tokens: str) -> str:
    """Split the text into the segments before, between and after the matches of :func:`extract_mentions`."""
    return _branch_on_names(f"split({text}, {{}})", name_tokens)


def classify_mention(mention: str, name_tokens: str, first_names: str) -> str:
    """Return a mention's PII kind, or null for non-name words and for cards or IBANs with an invalid checksum."""
    conditions = {
        kind: f"{mention} RLIKE {literal(f'^(?:{pattern})$')}"
        for kind, pattern in IDENTIFIER_PATTERNS.items()
    }
    conditions["iban"] += f" AND {iban_remainder(f"replace({mention}, ' ')")} = 1"
    conditions["card"] += f" AND {luhn_remainder(_extract_digits(mention))} = 0"
    is_given_name = f"lower({mention}) IN ({literals(GIVEN_NAMES)}) OR array_contains({first_names}.anywhere, lower({mention}))"
    conditions["given_name"] = (
        f"array_contains({name_tokens}, lower({mention})) AND ({is_given_name})"
    )
    conditions["family_name"] = f"array_contains({name_tokens}, lower({mention}))"
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(kind)}' for kind, condition in conditions.items())} END"


def infer_gender(mention: str, first_names: str) -> str:
    """Look up a mention in the output of :func:`extract_first_names`: 0 for female, 1 for male, otherwise null."""
    is_female, is_male = (
        f"array_contains({first_names}.{field}, lower({mention}))"
        for field in ("female", "male")
    )
    return f"CASE WHEN {is_female} THEN 0 WHEN {is_male} THEN 1 END"


def normalise_mention(mention: str, kind: str) -> str:
    """Return a mention's canonical form: a number without separators or dialling code, or lowercase text."""
    national_number = f"regexp_replace({mention}, {literal(COUNTRY_CODE)}, '')"
    return f"""CASE
        WHEN {kind} IN ('card', 'ssn', 'phone') THEN {_extract_digits(national_number)}
        WHEN {kind} = 'iban' THEN replace({mention}, ' ')
        WHEN {kind} IS NOT NULL THEN lower({mention})
    END"""


def luhn_remainder(digits: str) -> str:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid number."""
    weighted = "if(place % 2 = 0, try_cast(digit AS int), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[try_cast(digit AS int)])"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {weighted})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def iban_remainder(iban: str) -> str:
    """Compute the ISO 7064 mod-97 checksum, which is 1 for a valid IBAN. The input must not contain spaces."""
    numbers = f"transform(split(substr({iban}, 5) || left({iban}, 4), ''), sign -> int(conv(sign, 36, 10)))"
    return f"aggregate({numbers}, 0, (rest, number) -> (rest * if(number < 10, 10, 100) + number) % 97)"


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _branch_on_names(sql_template: str, name_tokens: str) -> str:
    with_names = sql_template.format(_whole_word_pattern(_IDENTIFIER, _CAPITALISED))
    without_names = sql_template.format(_whole_word_pattern(_IDENTIFIER))
    return f"if(size({name_tokens}) > 0, {with_names}, {without_names})"
