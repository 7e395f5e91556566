"""PII detection using regular expressions and check digits.

A person is detected by a title or a known given name followed by a capitalized word. All other
mentions of those names in the same text are then matched as well.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from tallyhouse.llm.expressions import split_chars, let
from tallyhouse.llm.vocabulary import GIVEN_NAMES, TITLES

_BEGIN = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"
_SECRET = r"[\w+/-]"

# Structured PII patterns, in order of precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){7,12}(?<=\d)(?!\.\d)"
    ),
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "secret": (
        rf"AKIA[A-Z\d]{{16}}|gh[opsu]_\w{{36}}|(?={_SECRET}{{16}})"
        rf"""(?<=(?i:key|password|secret|token)["']? ?[=:] ?["']?){_SECRET}++"""
    ),
}

_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_NEXT_NAME_PATTERN = rf" (?:\p{{Lu}}\. )?{_NAME_PATTERN}"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PREFIX_PATTERN = rf"(?:{'|'.join(TITLES)})\.? |(?=(?:{_GIVEN_NAME_PATTERN}){_NEXT_NAME_PATTERN}{_END})"
_PERSON_PATTERN = rf"(?=\p{{Lu}})(?:{_NAME_PREFIX_PATTERN})({_NAME_PATTERN}(?:{_NEXT_NAME_PATTERN}){{0,2}})"
_STRUCTURED_PII_PATTERN = "|".join(PATTERNS.values())

# Entity kinds that can be written with different separators.
NUMERIC_ENTITY_KINDS = ("ssn", "phone", "card", "iban")


def may_contain_pii(text: Column) -> Column:
    """Return whether the text matches any PII pattern."""
    return text.rlike(f"{_BEGIN}(?:{_STRUCTURED_PII_PATTERN}|{_PERSON_PATTERN}){_END}")


def mention_pattern(text: Column) -> Column:
    """Build a regex that matches structured PII and the person names found in this text."""
    persons = regexp_extract_all(text, lit(f"{_BEGIN}{_PERSON_PATTERN}{_END}"), 1)
    names = array_distinct(
        regexp_extract_all(array_join(persons, " "), lit(_NAME_PATTERN), 0)
    )
    variants = transform(names, lambda name: concat_ws("|", name, upper(name)))
    alternatives = concat_ws(
        "|", lit(_STRUCTURED_PII_PATTERN), sort_array(variants, asc=False)
    )
    return concat(lit(f"{_BEGIN}(?:"), alternatives, lit(f"){_END}"))


def normalize_mention(mention: Column) -> Column:
    """Return a mention's entity `kind` and canonical `value`.

    The result is null for a card number or IBAN with invalid check digits.
    """

    def matches(pattern: str) -> Column:
        return mention.rlike(f"^(?:{pattern})$")

    patterns = {**PATTERNS, "name": r"\p{Lu}[\p{L}'’-]+"}
    entity_kind = coalesce(
        *(when(matches(p), k) for k, p in patterns.items()), lit("secret")
    )

    def build_entity(kind: Column) -> Column:
        # Strip the country code too, so a phone number normalizes the same with or without it.
        stripped = regexp_replace(mention, r"^\+(?:[17]|\d\d)|[^A-Z\d]", "")
        value = when(kind.isin(*NUMERIC_ENTITY_KINDS), stripped).otherwise(
            lower(mention)
        )
        is_valid = (
            when(kind == "card", luhn_sum(stripped) % 10 == 0)
            .when(kind == "iban", iban_remainder(stripped) == 1)
            .otherwise(True)
        )
        return when(is_valid, struct(kind.alias("kind"), value.alias("value")))

    return let(entity_kind, build_entity)


def luhn_sum(digits: Column) -> Column:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split_chars(reverse(digits)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def iban_remainder(iban: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = split_chars(concat(substr(iban, lit(5)), left(iban, lit(4))))
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
