"""Generate keyed, format-preserving, collision-free surrogates for PII."""

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    length,
    lit,
    lpad,
    min_by,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from wattloom.functions.evaluation import evaluate_once
from wattloom.llm.pii_patterns import ALPHABETS, GENDERED_ENDING, GIVEN_NAMES
from wattloom.sources.workspace import materialize

# After this many collisions, assume the value space is exhausted and lengthen the surrogate.
_ATTEMPTS_PER_LENGTH = 32
_HEX_DIGITS = [(r"\p{XDigit}", "0123456789ABCDEF")]


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `value`, and materialize the mapping.

    A known given name maps to the next name of its script and gender in a keyed ordering, which
    cannot collide. For other entities, candidates are generated from a keyed hash. A candidate is
    rejected if it is a real value of the same kind, is already assigned, or was also generated by
    a higher-priority entity. Unassigned entities retry with more candidates per round until every
    entity has a unique surrogate.
    """
    name_surrogate = when(
        col("kind") == "name", try_element_at(_build_given_name_map(key), "value")
    )
    mapping = materialize(entities.withColumn("surrogate", name_surrogate), "entities")
    attempts = range(1)
    while not (pending := mapping.filter("surrogate IS NULL")).isEmpty():
        accepted = _resolve_collisions(
            mapping, _generate_candidates(pending, key, attempts)
        )
        updated = mapping.join(accepted, ["kind", "value"], "left")
        updated = updated.withColumn("surrogate", coalesce("surrogate", "won")).drop(
            "won"
        )
        mapping = materialize(updated, "surrogates")
        n_attempts = min(4 * len(attempts), _ATTEMPTS_PER_LENGTH)
        attempts = range(attempts.stop, attempts.stop + n_attempts)
    return mapping


def _luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, place: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10


def _iban_remainder(iban: Column) -> Column:
    """Return the ISO 7064 mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _build_given_name_map(key: str) -> Column:
    pairs = []
    for name_group in GIVEN_NAMES.values():
        names = name_group.lower().split()
        names.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        pairs += zip(names, names[1:] + names[:1], strict=True)
    return str_to_map(lit(",".join(f"{name}:{successor}" for name, successor in pairs)))


def _resolve_collisions(mapping: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each entity's earliest candidate that remains after resolving collisions.

    Real values and assigned surrogates are reserved. Among colliding candidates, the lowest
    `(attempt, value)` takes priority.
    """
    reserved_value = explode(array_compact(array("value", "surrogate"))).alias(
        "candidate"
    )
    reserved = mapping.select("kind", reserved_value, lit(-1).alias("attempt"), "value")
    return (
        reserved.unionByName(candidates)
        .groupBy("kind", "candidate")
        .agg(F.min(struct("attempt", "value")).alias("claim"))
        .filter("claim.attempt >= 0")
        .groupBy("kind", "claim.value")
        .agg(min_by("candidate", "claim.attempt").alias("won"))
    )


def _generate_candidates(pending: DataFrame, key: str, attempts: range) -> DataFrame:
    attempt = explode(sequence(lit(attempts[0]), lit(attempts[-1]))).alias("attempt")
    pad_length = (col("attempt") / _ATTEMPTS_PER_LENGTH).cast("int")
    padding = repeat(left("value", lit(1)), pad_length)
    seed = sha2(concat_ws("\x00", lit(key), "kind", "attempt", "value"), 256)
    template, kind = col("shape"), col("kind")
    candidate = (
        when(
            kind == "name",
            _scramble_keeping_suffix(template, f"(?<=..){GENDERED_ENDING}$"),
        )
        .when(kind == "email", _scramble_keeping_suffix(template, r"\.[^.]+$"))
        .when(
            kind == "ip",
            array_join(transform(split(template, r"\."), _surrogate_octet), "."),
        )
        .when(kind == "ipv6", _scramble_keeping_prefix(template, 4, _HEX_DIGITS))
        .when(kind == "mac", _scramble_keeping_prefix(template, 2, _HEX_DIGITS))
        .when(kind == "street", _surrogate_street(template))
        .when(kind == "card", _surrogate_card(template))
        .when(kind == "iban", _surrogate_iban(template))
        .when(kind == "secret", _surrogate_secret(template))
        .otherwise(_surrogate_number(template))
    )
    given_names = " ".join(GIVEN_NAMES.values()).lower().split()
    return (
        pending.select("kind", "value", attempt)
        .select("*", evaluate_once(seed=seed, shape=concat(padding, "value")))
        .select("kind", "value", "attempt", evaluate_once(candidate=candidate))
        .filter(~col("candidate").isin(given_names))
    )


def _keyed_random_int(place: Column, n: Column | int) -> Column:
    """Return a pseudorandom integer in `[0, n)` that cannot be predicted without the key."""
    digest = sha2(concat_ws(":", "seed", place), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % n).cast("int")


def _pick_char(alphabet: Column, place: Column) -> Column:
    return substr(alphabet, _keyed_random_int(place, length(alphabet)) + 1, lit(1))


def _scramble(text: Column, alphabets: list[tuple[str, str]] = ALPHABETS) -> Column:
    """Randomize each letter and digit within its alphabet, leaving other characters unchanged."""

    def replace_char(character: Column, place: Column) -> Column:
        choices = (
            when(character.rlike(pattern), letters) for pattern, letters in alphabets
        )
        return _pick_char(coalesce(*choices, character), place)

    return array_join(transform(split(text, ""), replace_char), "")


def _scramble_keeping_prefix(
    text: Column, prefix_length: int, alphabets: list[tuple[str, str]]
) -> Column:
    suffix = substr(text, lit(prefix_length + 1))
    return concat(left(text, lit(prefix_length)), _scramble(suffix, alphabets))


def _scramble_keeping_suffix(text: Column, suffix_pattern: str) -> Column:
    stem = regexp_replace(text, suffix_pattern, "")
    return concat(_scramble(stem), regexp_extract(text, suffix_pattern, 0))


def _surrogate_octet(octet: Column, place: Column) -> Column:
    n_digits = length(octet)
    number = (
        when(n_digits == 1, 1 + _keyed_random_int(place, 9))
        .when(n_digits == 2, 10 + _keyed_random_int(place, 90))
        .when(n_digits == 3, 100 + _keyed_random_int(place, 155))
        .otherwise(_keyed_random_int(place, 10**9))
    )
    return number.cast("string")


def _surrogate_number(digits: Column) -> Column:
    """Randomize the digits, using a leading digit valid for both phone numbers and SSNs."""
    return concat(_pick_char(lit("234578"), lit(-1)), _scramble(substr(digits, lit(2))))


def _surrogate_card(digits: Column) -> Column:
    """Randomize a card number, preserving its two-digit network prefix and Luhn remainder."""
    account = _scramble(substr(digits, lit(3), length(digits) - 3), ALPHABETS[:1])
    body = concat(left(digits, lit(2)), account)
    check_digit = pmod(
        _luhn_remainder(digits) - _luhn_remainder(concat(body, lit("0"))), 10
    )
    return concat(body, check_digit.cast("string"))


def _surrogate_iban(iban: Column) -> Column:
    """Randomize an IBAN, preserving its country code and checksum validity."""
    scrambled = _scramble_keeping_prefix(overlay(iban, lit("00"), 3), 4, ALPHABETS[:3])
    check_digits = pmod(_iban_remainder(iban) - _iban_remainder(scrambled) - 2, 97) + 2
    return overlay(scrambled, lpad(check_digits.cast("string"), 2, "0"), 3)


def _surrogate_street(address: Column) -> Column:
    """Randomize the house number (no leading zero) and street name, preserving the street type."""
    return overlay(
        _scramble_keeping_suffix(address, r" \p{L}+$"),
        _pick_char(lit("123456789"), lit(-1)),
        1,
    )


def _surrogate_secret(text: Column) -> Column:
    hex_surrogate = _scramble(text, [(".", "0123456789abcdef")])
    return when(text.rlike("^[0-9a-f]+$"), hex_surrogate).otherwise(_scramble(text))
