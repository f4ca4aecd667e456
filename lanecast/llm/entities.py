"""PII detection and format-preserving surrogate generation, implemented as Spark SQL expressions."""

import hmac
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    create_map,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Common given names by script and gender. A name is only ever replaced with another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Camille Carmen Elena Emily Emma Julia Laura Linda Lucia Maria Mary Sarah Sophie",
    (
        "Latin",
        "male",
    ): "Carlos Daniel David Hans James John Juan Lukas Michael Paul Peter Pierre Robert Thomas William",
    ("Cyrillic", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ова ева ина ская ов ев ин ский ska ski ová dóttir son ου ος ης".split()
)
# Replacement alphabet for each class of lowercase character. The first matching class is used.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלסעקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलस"),
    (r"\p{IsHan}", "安白春东方光海江林明平山天文"),
    (r"\p{IsHiragana}", "かきくさしたなはまみらり"),
    (r"\p{IsKatakana}", "カキクサシタナハマミラリ"),
    (r"\p{IsHangul}", "가나다라마바사아자하"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
_EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_SURNAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|\d)"
_DIGIT_KINDS = ("card", "social_security", "phone")


def _case_when(
    cases: list[tuple[Column, Column | str]], otherwise: Column | str | None
) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(otherwise)


def build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches all PII mentions in the text.

    A surname that appears once after a title or given name is matched everywhere in that text.
    """
    full_name_pattern = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{'|'.join(TITLES)})\.?|{_GIVEN_NAME_PATTERN}) ){{1,4}}+({_SURNAME_PATTERN})"
    surnames = array_distinct(regexp_extract_all(text, lit(full_name_pattern), 1))
    return concat(
        lit(
            rf"(?<![A-Za-z0-9])(?:{_EMAIL_PATTERN}|(?=[\d+(])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![A-Za-z0-9])"
        ),
        concat_ws(
            "|",
            lit(rf"|(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN_NAME_PATTERN}"),
            sort_array(surnames, asc=False),
        ),
        lit(r")(?!\p{L}))"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention matched by the regex from ``build_mention_pattern``."""
    patterns = {
        "email": _EMAIL_PATTERN,
        **_NUMBER_PATTERNS,
        "given_name": _GIVEN_NAME_PATTERN,
    }
    return _case_when(
        [
            (mention.rlike(rf"^(?:{pattern})\z"), kind)
            for kind, pattern in patterns.items()
        ],
        "surname",
    )


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: a number's digits without the country code, or a lowercased email address."""
    digits = regexp_replace(mention, rf"{_COUNTRY_CODE_PATTERN}|\D", "")
    return (
        when(kind.isin(*_DIGIT_KINDS), digits)
        .when(kind == "email", lower(mention))
        .otherwise(mention)
    )


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the country code, separators and capitalisation of the original mention."""
    national_number = regexp_replace(mention, _COUNTRY_CODE_PATTERN, "")
    # Prefix each digit with its original separator, which is usually empty.
    formatted_digits = zip_with(
        split(national_number, r"\d"),
        split(surrogate, ""),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    return (
        when(
            kind.isin(*_DIGIT_KINDS),
            concat_ws(
                "", regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0), formatted_digits
            ),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )


def substitute_given_name(name: Column, key: str) -> Column:
    """Map a given name to another of the same script and gender, using a keyed cyclic permutation.

    Unknown names map to null.
    """
    map_entries = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda given_name: hmac.digest(
                key.encode(), given_name.encode(), "sha256"
            ),
        )
        map_entries += [
            lit(given_name)
            for pair in zip(shuffled, shuffled[1:] + shuffled[:1])
            for given_name in pair
        ]
    return try_element_at(create_map(*map_entries), name)


def generate_surrogate(
    value: Column, kind: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a surrogate of the same entity type from ``seed``. It may be longer if ``extra_length`` is positive.

    Digits are replaced with digits, and letters keep their script, case and vowel or consonant class. Email addresses
    keep their top-level domain, surnames their gendered suffix, and card numbers their first digit and Luhn checksum,
    whether valid or not.
    """
    suffix_pattern = (
        when(kind == "email", r"\.[^.]+\z")
        .when(kind == "surname", rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})\z")
        .otherwise(r"\z")
    )
    stem = regexp_replace(value, suffix_pattern, lit(""))
    randomised_stem = _randomise_characters(
        concat(stem, repeat(lower(right(stem, lit(1))), extra_length)), seed
    )
    card_body = concat(left(value, lit(1)), substr(randomised_stem, lit(3)))
    check_digit = pmod(_luhn_sum(value) - _luhn_sum(concat(card_body, lit("0"))), 10)
    return (
        when(kind == "ip_address", _randomise_ip_address(value, seed, extra_length))
        .when(kind == "card", concat(card_body, check_digit.cast("string")))
        .otherwise(concat(randomised_stem, substr(value, length(stem) + 1)))
    )


def _randomise_characters(value: Column, seed: Column) -> Column:
    def randomise_character(character: Column, position: Column) -> Column:
        lowercase = lower(character)
        hash_value = xxhash64(seed, position)
        cases = [
            (
                lowercase.rlike(pattern),
                substring(
                    lit(alphabet), pmod(hash_value, len(alphabet)).cast("int") + 1, 1
                ),
            )
            for pattern, alphabet in _ALPHABETS
        ]
        return _case_when(cases, character)

    characters = split(value, "")
    case_preserved = zip_with(
        characters,
        transform(characters, randomise_character),
        lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
    )
    return array_join(case_preserved, "")


def _randomise_ip_address(
    address: Column, seed: Column, extra_length: Column
) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        hash_value = xxhash64(seed, position)
        n_digits = length(octet)
        return (
            when(extra_length > 0, pmod(hash_value, 256 * extra_length))
            .when(n_digits == 1, pmod(hash_value, 10))
            .when(n_digits == 2, 10 + pmod(hash_value, 90))
            .otherwise(100 + pmod(hash_value, 156))
            .cast("string")
        )

    return array_join(transform(split(address, r"\."), randomise_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)
