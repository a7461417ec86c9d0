"""Pseudonymize PII with surrogate values, using only built-in DataFrame functions.

Only documents that contain PII are materialized and shuffled. All others pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    upper,
    when,
    zip_with,
)

from wattloom.functions.evaluation import evaluate_once
from wattloom.llm import pii_patterns as patterns
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.surrogates import assign_surrogates
from wattloom.operators.skew import repartition_small_input
from wattloom.sources.workspace import materialize

_ANY_PII_PATTERN = "|".join(patterns.PII_PATTERNS.values())
# Entity matching ignores separators and case for code kinds, and only case for word kinds.
_CODE_KINDS = ["card", "iban", "mac", "phone", "ssn"]
_WORD_KINDS = ["name", "email", "street"]


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace names, addresses, personal identifiers and secrets with surrogates derived from `key`.

    Addresses are street, e-mail, IP and MAC addresses. Personal identifiers are phone, card, bank
    account (IBAN) and social security numbers.

    Returns one row per input row: `doc_id`, the new `text`, `n_replaced` and the `kinds` replaced,
    in order. Surrogates preserve the original's kind, format, script and case. Names keep their
    gender and valid checksums stay valid. Entities map one-to-one to surrogates across the whole
    corpus, regardless of spacing or capitalization. If a document names a person in full or by
    title, each part of that name is replaced throughout that document.

    Keep `key` secret: it appears in Spark's plans and logs, and anyone who has it can test guesses.
    The intermediate tables under `spark.checkpoint.dir` contain the original values.

    Null texts and texts without PII are returned unchanged. Long texts are not truncated. Duplicate
    rows and rows with a null or shared id are each rewritten. Empty input produces empty output.
    """
    texts = repartition_small_input(documents).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    pii_pattern = f"{patterns.WORD_START}(?:{_ANY_PII_PATTERN}|{patterns.PERSON}){patterns.WORD_END}"
    has_pii = coalesce(col("text").rlike(pii_pattern), lit(False))

    split_texts = materialize(
        _split_at_mentions(texts.filter(has_pii)), "personal-texts"
    )
    mentions = materialize(_classify_mentions(split_texts), "mentions")
    entities = mentions.groupBy("kind", "value").agg(count("*").alias("n_mentions"))
    surrogates = assign_surrogates(entities, key)
    replacement = struct(
        "place", concat("prefix", _format_surrogate()).alias("text"), "kind"
    )
    replacements_by_row = (
        skew_join_groups(
            mentions, surrogates, ["kind", "value"], "n_mentions", "row_no"
        )
        .groupBy("row_no")
        .agg(sort_array(collect_list(replacement)).alias("new"))
    )
    empty_kinds = array().cast("array<string>")
    rewritten = split_texts.join(replacements_by_row, "row_no", "left").select(
        "doc_id",
        _interleave(col("between"), col("new.text")).alias("text"),
        coalesce(array_compact("new.kind"), empty_kinds).alias("kinds"),
    )
    unchanged = texts.filter(~has_pii).withColumn("kinds", empty_kinds)
    n_replaced = size("kinds").cast("long").alias("n_replaced")
    return rewritten.union(unchanged).select("doc_id", "text", n_replaced, "kinds")


def _split_at_mentions(texts: DataFrame) -> DataFrame:
    """Split each text into its PII `mentions` and the segments `between` them."""
    person_mentions = regexp_extract_all(
        "text", lit(patterns.WORD_START + patterns.PERSON), 0
    )
    without_titles = regexp_replace(
        array_join(person_mentions, ","), patterns.WORD_START + patterns.TITLE, ""
    )
    name_parts = array_distinct(
        regexp_extract_all(without_titles, lit(patterns.NAME_WORD), 0)
    )
    alternatives = concat_ws("|", lit(_ANY_PII_PATTERN), name_parts)
    pattern = concat(
        lit(f"{patterns.WORD_START}(?:"), alternatives, lit(f"){patterns.WORD_END}")
    )
    return texts.select("doc_id", "text", evaluate_once(pattern=pattern)).select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        split("text", col("pattern")).alias("between"),
    )


def _classify_mentions(split_texts: DataFrame) -> DataFrame:
    """Return one row per mention: its `kind`, preserved `prefix`, `spelling` and canonical `value`."""
    mention = col("mention")
    kind = col("kind")
    spelling = col("spelling")
    kind_matches = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns.PII_PATTERNS.items()
    ]
    prefixes = [
        when(kind == name, regexp_extract(mention, prefix, 0))
        for name, prefix in patterns.PRESERVED_PREFIXES.items()
    ]
    canonical_value = (
        when(kind.isin(_CODE_KINDS), upper(regexp_replace(spelling, r"\P{Alnum}", "")))
        .when(kind == "ipv6", upper(spelling))
        .when(kind.isin(_WORD_KINDS), lower(spelling))
        .otherwise(spelling)
    )
    derived_columns = {
        "kind": coalesce(*kind_matches, lit("name")),
        "prefix": coalesce(*prefixes, lit("")),
        "spelling": substr(mention, length("prefix") + 1),
        "value": canonical_value,
    }
    mentions = split_texts.select(
        "row_no", posexplode("mentions").alias("place", "mention")
    )
    for name, expr in derived_columns.items():
        mentions = mentions.select("*", evaluate_once(**{name: expr}))
    return mentions.drop("mention")


def _format_surrogate() -> Column:
    """Format the `surrogate` to match the separators and case of the mention's `spelling`."""
    characters = split("surrogate", "")
    kind = col("kind")
    case_matched = zip_with(
        split("spelling", ""),
        characters,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    with_separators = _interleave(split("spelling", r"\p{Alnum}"), characters)
    return (
        when(kind.isin(_CODE_KINDS), _match_case(with_separators))
        .when(kind == "ipv6", _match_case(col("surrogate")))
        .when(kind.isin(_WORD_KINDS), array_join(case_matched, ""))
        .otherwise(col("surrogate"))
    )


def _match_case(code: Column) -> Column:
    return when(col("spelling").rlike("[a-z]"), lower(code)).otherwise(code)


def _interleave(first: Column, second: Column) -> Column:
    return array_join(zip_with(first, second, lambda a, b: concat_ws("", a, b)), "")
