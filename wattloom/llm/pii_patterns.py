"""PII detection patterns (Java regex syntax), plus given names and alphabets for surrogates."""

# Common given names, grouped by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth "
    "Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Margaret Maria Marie "
    "Mary Olivia Patricia Priya Sarah Sofia Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Bob Carlos Charles Daniel David George Hans Henry "
    "Jacques James John Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre "
    "Richard Robert Stefan Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Suffixes that mark the gender of any other name. Surrogates preserve them.
GENDERED_ENDING = (
    "(?:ова|ева|ина|ская|ов|ев|ин|ский|а|я|ου|ος|ης|ας|ς|ova|eva|ska|ov|ev|ski|a)"
)


def _code_points(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


# (character pattern, replacement alphabet) pairs. The first matching pattern takes precedence.
ALPHABETS = [
    (r"\p{N}", "0123456789"),
    ("[aeiouyàáâãäåèéêëìíîïòóôõöøùúûü]", "aeiou"),
    (r"[\p{Lu}&&\p{IsLatin}]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωάέήίόύώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArmenian}", _code_points(0x561, 0x586)),
    (r"\p{IsHebrew}", _code_points(0x5D0, 0x5EA)),
    (r"\p{IsArabic}", _code_points(0x627, 0x63A)),
    (r"\p{IsDevanagari}", _code_points(0x915, 0x939)),
    (r"\p{IsHan}", _code_points(0x4E00, 0x4E7F)),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

NAME_WORD = r"\p{Lu}\p{Ll}\p{L}*+"

_STREET_TYPE = "(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive)"
_HEX = r"\p{XDigit}"
_HEXTET = rf"(?::{_HEX}{{1,4}})"
# The first hextet of a global, unique local or link-local IPv6 address.
_IPV6_START = rf"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?"
    r"(?:= ?[\"']?|: ?(?:[\"']|(?=[^\s\d]{0,64}+\d)))"
)
# Prevents the match for a secret's value from consuming the next secret's label.
_NO_ASSIGNMENT_LOOKAHEAD = r"(?! ?[=:] ?[\"']\w| = \w)"

# Patterns for fixed-format entity kinds. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_IPV6_START}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "mac": rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
    "street": rf"\d{{1,5}} (?:{NAME_WORD} ){{1,3}}{_STREET_TYPE}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){8,14}",
    "secret": rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}|gh[pousr]_[A-Za-z0-9]{{36}}"
    rf"|{_SECRET_LABEL}[^\s\"']{{5,}}[\p{{L}}\p{{N}}]{_NO_ASSIGNMENT_LOOKAHEAD}",
}

# Non-identifying prefixes that are left unchanged: a country code or a secret's label.
PRESERVED_PREFIXES = {
    "phone": r"^\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)",
    "secret": rf"^(?:{_SECRET_LABEL})?(?:(?:AKIA|ASIA|gh[pousr]_)(?=.))?",
}

TITLE = (
    r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Mme|Señora|Señor|Sra|Sr)\.? "
)
_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_SURNAME = rf"(?:\p{{Lu}}(?:\. |'))?{NAME_WORD}(?:-{NAME_WORD})?"
# Matches a name preceded by a title, or a known given name followed by a surname.
PERSON = rf"(?=\p{{Lu}})(?:(?:{TITLE}){{1,3}}|(?:{_GIVEN}) ){_SURNAME}(?: {_SURNAME})?"
