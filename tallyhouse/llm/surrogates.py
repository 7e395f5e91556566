"""Pseudonymize PII with keyed surrogates of the same type, script and format.

Each distinct entity maps to one surrogate, so mentions stay consistent within and across
documents. A candidate that collides with a real value or another entity's surrogate is regenerated,
so the mapping is one-to-one. Known given names are the exception: they are permuted among names of
the same script and gender. Only built-in Spark functions are used.
"""

import hmac
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.errors import JobError
from tallyhouse.llm import entities
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import split_chars, let, interleave
from tallyhouse.llm.vocabulary import GIVEN_NAMES
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize

SECRET_CONFIG_KEY = "spark.tallyhouse.surrogates.secret"

_MAX_ATTEMPTS = 64
# After this many collisions, assume the format is exhausted and allow longer surrogates.
_ATTEMPTS_PER_LENGTH = 4

# Maps each regex character class to its replacement characters. The first match applies.
_REPLACEMENT_CHARS = {
    r"\d": digits,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华",
    r"\p{L}": "bcdfghjklmnprstvz",
}
_HEX_REPLACEMENT_CHARS = {r"\d": digits, "[a-f]": "abcdef"}

# Gendered name suffixes and credential issuer prefixes. Surrogates preserve both.
_GENDERED_ENDING = "(?<=..)(?:[eo]va?|sk[ai]|a|[ео]ва?|ина?|ая|ий|а|[οηα]ς|ου)$"
_ISSUER_PREFIX = "^(?:akia|gh[opsu]_)"

_EMAIL_PARTS = r"(.*)(@.*)(\..*)"


def pseudonymize_pii(
    docs: DataFrame, secret: str | None = None, count_as: str = "n_replaced"
) -> DataFrame:
    """Replace PII in `text` with surrogates and add the replacement count as column `count_as`.

    `secret` defaults to the `SECRET_CONFIG_KEY` config value. Runs with the same secret produce the
    same surrogates, except where a collision forces a retry. If no secret is set, the key is a
    digest of all detected entities, which requires the original corpus to derive. That fallback is
    too weak if the full set of entities could be guessed.

    Null and empty texts are unchanged, and long texts are scanned in full. IDs are ignored, so
    duplicate rows get the same text. An existing `count_as` column is overwritten, and empty input
    returns no rows. Only texts that need replacements are shuffled.
    """
    docs = docs.drop(count_as)
    may_have_pii = entities.may_contain_pii(text_or_empty())
    flagged_docs = materialize(_find_mentions(docs.filter(may_have_pii)), "suspects")
    mentions = flagged_docs.select(
        "row_id", posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn("entity", entities.normalize_mention(col("mention")))
    mentions = materialize(mentions, "mentions")

    surrogates = assign_surrogates(
        mentions.select("entity").dropna().distinct(), secret
    )
    formatted = join_salted(mentions, surrogates, "entity", "left").select(
        "row_id",
        "surrogate",
        struct("place", _format_surrogate().alias("text")).alias("filling"),
    )
    replacements = formatted.groupBy("row_id").agg(
        sort_array(collect_list("filling"))["text"].alias("fillings"),
        count("surrogate").alias("n_replaced"),
    )
    rewritten_text = interleave(split("row.text", col("pattern")), col("fillings"))
    rewritten_docs = flagged_docs.join(replacements, "row_id").withColumn(
        "row", col("row").withField("text", rewritten_text)
    )
    unchanged_docs = docs.filter(~may_have_pii).withColumn(
        count_as, lit(0).cast("bigint")
    )
    return unchanged_docs.union(rewritten_docs.select("row.*", "n_replaced"))


def assign_surrogates(entities_df: DataFrame, secret: str | None = None) -> DataFrame:
    """Map each distinct `entity` (`kind`, `value`) to a unique `surrogate` in normalized form."""
    pending = entities_df = materialize(entities_df, "entities")
    secret = (
        secret
        or entities_df.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
        or _compute_entities_digest(entities_df)
    )
    assigned = _build_given_name_mapping(entities_df.sparkSession, secret)
    real_values = entities_df.select(col("entity.value").alias("surrogate"))

    for attempt in range(_MAX_ATTEMPTS):
        pending = materialize(pending.join(assigned, "entity", "left_anti"), "pending")
        if pending.isEmpty():
            return assigned
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(col("entity"), secret, attempt)
        )
        reserved = real_values.union(assigned.select("surrogate"))
        accepted = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(
                F.min("entity").alias("entity"),
                bool_or(isnull("entity")).alias("is_taken"),
            )
            .filter("NOT is_taken")
        )
        assigned = assigned.union(
            materialize(accepted.select("entity", "surrogate"), "surrogates")
        )
    raise JobError(f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts")


def _find_mentions(docs: DataFrame) -> DataFrame:
    df = docs.select(
        monotonically_increasing_id().alias("row_id"),
        struct("*").alias("row"),
        entities.mention_pattern(col("text")).alias("pattern"),
    )
    return df.withColumn("mentions", regexp_extract_all("row.text", col("pattern"), 0))


def _compute_entities_digest(entities_df: DataFrame) -> str:
    hashes = (
        bit_xor(xxhash64(lit(seed), sha2("entity.value", 256))) for seed in range(4)
    )
    return ":".join(map(str, entities_df.agg(*hashes).first()))


def _build_given_name_mapping(spark: SparkSession, secret: str) -> DataFrame:
    """Map each given name to the next of the same script and gender, in cyclic HMAC order."""
    names, successors = [], []
    for name_group in GIVEN_NAMES.values():
        sorted_names = sorted(
            (name.lower() for name in name_group),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        names += sorted_names
        successors += sorted_names[1:] + sorted_names[:1]
    index = col("id").cast("int")
    entity = struct(lit("name").alias("kind"), lit(names)[index].alias("value"))
    mapping = spark.range(len(names), numPartitions=1).select(
        entity, lit(successors)[index]
    )
    return mapping.toDF("entity", "surrogate")


def _generate_candidate(entity: Column, secret: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for the given attempt."""
    kind, value = entity.kind, entity.value
    padding = lit("la" * (attempt // _ATTEMPTS_PER_LENGTH))

    def keyed_hash(*parts: Column) -> Column:
        return sha2(concat_ws("\0", lit(secret), *parts), 256)

    def build_candidate(seed: Column) -> Column:
        def split_affix(pattern: str) -> tuple[Column, Column]:
            return regexp_extract(value, pattern, 0), regexp_replace(value, pattern, "")

        name_suffix, stem = split_affix(_GENDERED_ENDING)
        issuer, token = split_affix(_ISSUER_PREFIX)
        local_part, domain, tld = (
            regexp_extract(value, _EMAIL_PARTS, n) for n in (1, 2, 3)
        )
        # Seed the domain separately so that addresses sharing a domain also share its surrogate.
        email_parts = (
            _substitute_chars(concat(padding, local_part), seed),
            _substitute_chars(domain, keyed_hash(domain)),
            tld,
        )
        return (
            when(
                kind == "name",
                concat(_substitute_chars(concat(padding, stem), seed), name_suffix),
            )
            .when(kind == "email", concat(*email_parts))
            .when(
                kind == "ip",
                _generate_ip_address(value, seed, attempt < _ATTEMPTS_PER_LENGTH),
            )
            .when(kind == "card", _generate_card_number(value, seed))
            .when(kind == "iban", _generate_iban(value, seed))
            .when(
                value.rlike("^[a-f0-9:]+$"),
                _substitute_chars(value, seed, _HEX_REPLACEMENT_CHARS),
            )
            .otherwise(concat(issuer, _substitute_chars(token, seed)))
        )

    return let(keyed_hash(kind, value, lit(str(attempt))), build_candidate)


def _substitute_chars(
    text: Column, seed: Column, replacements: dict[str, str] = _REPLACEMENT_CHARS
) -> Column:
    def replace_char(character: Column, position: Column) -> Column:
        def pick_char(choices: str) -> Column:
            index = pmod(xxhash64(seed, position), lit(len(choices))).cast("int")
            return substr(lit(choices), index + 1, lit(1))

        cases = (
            when(character.rlike(pattern), pick_char(chars))
            for pattern, chars in replacements.items()
        )
        return coalesce(*cases, character)

    return array_join(transform(split_chars(text), replace_char), "")


def _generate_ip_address(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        width = length(octet) if keep_widths else lit(0)
        min_value = lit([1, 1, 10, 100])[width]
        range_size = lit([254, 9, 90, 155])[width]
        return (min_value + pmod(xxhash64(seed, position), range_size)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""

    def append_check_digit(body: Column) -> Column:
        check_digit = pmod(-entities.luhn_sum(concat(body, lit("0"))), lit(10))
        return concat(body, check_digit.cast("string"))

    middle_digits = substr(value, lit(2), length(value) - 2)
    return let(
        concat(left(value, lit(1)), _substitute_chars(middle_digits, seed)),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country code."""
    country = left(value, lit(2))

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - entities.iban_remainder(concat(country, lit("00"), bban))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    return let(_substitute_chars(substr(value, lit(5)), seed), build_iban)


def _format_surrogate() -> Column:
    """Format `surrogate` to match the separators, prefix and casing of its `mention`."""
    mention = col("mention")
    surrogate = col("surrogate")
    alphanumerics = regexp_replace(mention, r"[^A-Z\d]", "")
    country_code = left(alphanumerics, length(alphanumerics) - length(surrogate))
    with_separators = interleave(
        split(mention, r"[A-Z\d]"), split_chars(concat(country_code, surrogate))
    )
    cased_chars = zip_with(
        split_chars(mention),
        split_chars(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(isnull(surrogate), mention)
        .when(col("entity.kind").isin(*entities.NUMERIC_ENTITY_KINDS), with_separators)
        .otherwise(array_join(cased_chars, ""))
    )
