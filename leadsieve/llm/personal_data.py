"""Java regular expressions and column expressions for detecting personal data (PII)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by gender and script.
GIVEN_NAMES = {
    ("female", "Latin"): (
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Hannah Helen Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Olivia Patricia "
        "Petra Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("male", "Latin"): (
        "Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier John "
        "Joseph José Juan Klaus Louis Manuel Matthew Michael Miguel Nicolas Paul Pedro Peter Philippe Pierre "
        "Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    ("female", "Cyrillic"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("male", "Cyrillic"): (
        "Александр Алексей Андрей Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег Павел Пётр Сергей"
    ).split(),
}

# Honorific titles, keyed by the gender they imply.
_TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|[Гг]оспожа",
    "male": "Mr|Herr|Monsieur|Sr|Señor|[Гг]осподин",
    "unknown": "Dr|Prof",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,3}[=:][ \t]{0,3}["']?"""
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|xox[abp]-|sk[-_])"

# Order matters: the first matching pattern determines a mention's kind.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}_.%+-]{0,254}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,12}\p{L}{2,24}",
    "secret": rf"{_SECRET_ASSIGNMENT}[A-Za-z0-9][\w+/-]{{7,}}+|{_KEY_PREFIX}[A-Za-z0-9][\w-]{{15,}}+",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}",
    "card": r"(?=\d)(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{2}[ -]?\d{2}|\+\d(?:[ .-]?\d){7,14}",
}

# Prefixes that are part of a mention's format rather than the entity value.
_PRESERVED_PREFIX_PATTERNS = {
    "secret": rf"^(?:{_SECRET_ASSIGNMENT})?(?:{_KEY_PREFIX}(?=[A-Za-z0-9]))?",
    "phone": r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
}

# Entity kinds that are identified by their digits alone.
NUMBER_KINDS = ("card", "ssn", "phone")

_ANY_TITLE = "|".join(_TITLES.values())
_ANY_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_STRUCTURED_PATTERN = "|".join(_ENTITY_PATTERNS.values())
# The lookahead rejects most words before the long alternation of given names is tried.
_PERSON_PATTERN = (
    r"(?=[\p{Lu}г]\p{Ll}++\.? \p{Lu})"
    rf"(?:(?:(?:{_ANY_TITLE})\.? ){{1,3}}+(?:{_NAME_WORD} )?|(?:(?:{_ANY_GIVEN_NAME}) ){{1,3}}){_NAME_WORD}"
)


def has_personal_data(text: Column) -> Column:
    """Return whether the text contains personal data. Null text yields false."""
    return F.coalesce(
        text.rlike(f"{_START}(?:{_STRUCTURED_PATTERN}|{_PERSON_PATTERN}){_END}"),
        F.lit(False),
    )


def extract_person_names(text: Column) -> Column:
    """Extract the distinct names that start with a title or a known given name, joined by newlines."""
    return F.array_join(
        F.array_distinct(
            F.regexp_extract_all(text, F.lit(f"{_START}{_PERSON_PATTERN}{_END}"), 0)
        ),
        "\n",
    )


def build_mention_pattern(person_names: Column) -> Column:
    """Build a per-row regex that matches structured entities and each word of `person_names`, even on its own."""
    name_word_pattern = f"{_START}(?!(?:{_ANY_TITLE}){_END}){_NAME_WORD}"
    words = F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(person_names, F.lit(name_word_pattern), 0)
        ),
        asc=False,
    )
    return F.concat(
        F.concat_ws("|", F.lit(f"{_START}(?:{_STRUCTURED_PATTERN}"), words),
        F.lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as `email`, `secret`, `ipv4`, `ipv6`, `card`, `ssn`, `phone` or `name`."""
    kind_cases = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _ENTITY_PATTERNS.items()
    )
    return F.coalesce(*kind_cases, F.lit("name"))


def extract_preserved_prefix(mention: Column, kind: Column) -> Column:
    """Extract the prefix to leave unchanged: a phone's country code, or a secret's `password=` or vendor prefix."""
    prefix_cases = (
        F.when(kind == name, F.regexp_extract(mention, pattern, 0))
        for name, pattern in _PRESERVED_PREFIX_PATTERNS.items()
    )
    return F.coalesce(*prefix_cases, F.lit(""))


def normalize_entity_value(value: Column, kind: Column) -> Column:
    """Return an entity's canonical form: digits only for numeric kinds, lowercase otherwise."""
    return F.when(
        kind.isin(*NUMBER_KINDS), F.regexp_replace(value, r"\D", "")
    ).otherwise(F.lower(value))


def infer_gender(word: Column, person_names: Column) -> Column:
    """Return `female` or `male` for a given name that is known or follows a gendered title, otherwise null."""
    known_name_cases = (
        F.when(word.isin(names), gender) for (gender, _), names in GIVEN_NAMES.items()
    )

    def infer_from_title(gender: str) -> Column:
        pattern = rf"{_START}(?:{_TITLES[gender]})\.? (?:(?:{_ANY_TITLE})\.? )*+({_NAME_WORD}) "
        return F.when(
            F.array_contains(
                F.regexp_extract_all(person_names, F.lit(pattern), 1), word
            ),
            gender,
        )

    return F.coalesce(
        *known_name_cases, infer_from_title("female"), infer_from_title("male")
    )
