"""Pseudonymize personal data with keyed, format-preserving surrogates, using only built-in Spark functions."""

import hashlib
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.columns import string_array
from leadsieve.llm import personal_data
from leadsieve.llm.tables import Materializer, working_tables
from leadsieve.operators.joins import lookup
from leadsieve.operators.unions import union_all
from leadsieve.sources.scratch import stored

_ENTITY_KEY = ["kind", "identity"]
_CANDIDATES_PER_PASS = 4
_FORMAT_PRESERVING_PASSES = 3
_MAX_PASSES = 16


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabets for lowercase characters. The first matching class applies; punctuation matches none.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHan}": _char_range("一", "乙"),
    r"\p{IsHangul}": _char_range("가", "갸"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Synthetic names are consonant-vowel syllables plus a suffix chosen by gender and script. None denotes a family name.
_SYLLABLES = {"Latin": "ba", "Cyrillic": "ба"}
_NAME_ENDINGS = {
    ("female", "Latin"): "na",
    ("male", "Latin"): "rik",
    (None, "Latin"): "son",
    ("female", "Cyrillic"): "на",
    ("male", "Cyrillic"): "мир",
    (None, "Cyrillic"): "нов",
}
_FEMININE_FAMILY_NAME = "(?:[оеё]ва|[иы]на|ая)$"


def replace_personal_data(documents_df: DataFrame, key: bytes) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and `replacements` (`start`, `kind` and `surrogate`).

    `leadsieve.llm.personal_data` detects email and IP addresses, phone, card and social security numbers, secrets and
    person names. A surrogate preserves the kind, script, case and punctuation of the original. Names keep their
    gender, and card numbers pass the Luhn check. `start` is a zero-based character offset into the new text.

    Across the table, all mentions of an entity get the same surrogate, no two entities share one, and no surrogate
    equals a detected value. Surrogates are derived with HMAC-SHA256 under `key`, so the same table and key give the
    same result. The key can be recovered from query plans and event logs, so treat those as secrets too. A surrogate
    outgrows the original format only when that format has almost no unused values left.

    Texts without personal data, including null and empty ones, are returned unchanged and never shuffled. Long texts
    are scanned in full. Each row is rewritten separately, so null IDs and duplicate rows are preserved. If entities
    collide on a surrogate, the lexicographically first one gets it and the others retry.
    """
    texts_df = documents_df.select("doc_id", F.col("text").cast("string"))
    has_pii = personal_data.has_personal_data(F.col("text"))
    with working_tables(documents_df.sparkSession) as materialize:
        segments_df = materialize(_split_at_mentions(texts_df.filter(has_pii)))
        mentions_df = materialize(_explode_mentions(segments_df))
        surrogates_df = _assign_surrogates(
            materialize(
                mentions_df.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))
            ),
            key,
            materialize,
        )
        rewritten_df = stored(
            _reassemble_texts(
                segments_df, lookup(mentions_df, surrogates_df, _ENTITY_KEY, "inner")
            )
        )
    empty_replacements = F.array().cast(rewritten_df.schema["replacements"].dataType)
    return rewritten_df.unionByName(
        texts_df.filter(~has_pii).withColumn("replacements", empty_replacements)
    )


def _split_at_mentions(texts_df: DataFrame) -> DataFrame:
    """Split each text into `mentions` and the `gaps` around them, and assign a unique `row` ID."""
    with_names_df = texts_df.withColumn(
        "people", personal_data.extract_person_names(F.col("text"))
    )
    return with_names_df.withColumn(
        "pattern", personal_data.build_mention_pattern(F.col("people"))
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "people",
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _explode_mentions(segments_df: DataFrame) -> DataFrame:
    """Return one row per mention, split into a preserved prefix (`label`) and the `value` to replace."""
    mention = F.col("mention")
    kind = F.col("kind")
    value = F.col("value")
    pairs = F.expr(
        "zip_with(mentions, gaps, (mention, gap) -> named_struct('mention', mention, 'gap', length(gap)))"
    )
    exploded_df = segments_df.select(
        "row", "people", F.posexplode(pairs).alias("number", "pair")
    ).select("*", "pair.*")
    parsed_df = (
        exploded_df.filter(mention.isNotNull())
        .withColumn("kind", personal_data.classify_mention(mention))
        .withColumn("label", personal_data.extract_preserved_prefix(mention, kind))
        .withColumn("value", F.substr(mention, F.length("label") + 1))
    )
    gender = F.when(
        kind == "name", personal_data.infer_gender(value, F.col("people"))
    ).alias("gender")
    identity = personal_data.normalize_entity_value(value, kind).alias("identity")
    return parsed_df.select(
        "row", "number", "gap", "kind", "label", "value", identity, gender
    )


def _assign_surrogates(
    entities_df: DataFrame, key: bytes, materialize: Materializer
) -> DataFrame:
    """Assign a unique `surrogate` to each entity.

    In each pass, an entity selects its first candidate that is neither a real value nor already assigned. If several
    entities select the same candidate, only one gets it. Unassigned entities retry in the next pass.
    """
    pending_df = entities_df
    reserved_dfs = [entities_df.select("kind", F.col("identity").alias("surrogate"))]
    assigned_dfs = []
    for pass_number in range(_MAX_PASSES):
        attempts = F.sequence(
            F.lit(pass_number * _CANDIDATES_PER_PASS),
            F.lit((pass_number + 1) * _CANDIDATES_PER_PASS - 1),
        )
        seed = _hmac(key, F.concat_ws(":", "kind", "attempt", "identity"))
        seeded_df = pending_df.withColumn("attempt", F.explode(attempts)).withColumn(
            "seed", seed
        )
        candidates_df = materialize(
            seeded_df.select(
                *_ENTITY_KEY,
                "attempt",
                _generate_candidate(pass_number).alias("surrogate"),
            )
        )
        available_df = candidates_df.join(
            union_all(reserved_dfs), ["kind", "surrogate"], "left_anti"
        )
        selected_df = available_df.groupBy(*_ENTITY_KEY).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        new_assignments_df = materialize(
            selected_df.groupBy("kind", "surrogate").agg(
                F.min("identity").alias("identity")
            )
        )
        assigned_dfs.append(new_assignments_df)
        reserved_dfs.append(new_assignments_df.drop("identity"))
        pending_df = materialize(
            pending_df.join(new_assignments_df, _ENTITY_KEY, "left_anti")
        )
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise ValueError(
        f"The values of kind {pending_df.first().kind} leave too few free ones to serve as surrogates"
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as a hex string."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _seeded_randint(position: Column, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in `[0, upper_bound)`, determined by the row's `seed` and `position`."""
    hex_digits = F.substring(F.sha2(F.concat_ws(":", "seed", position), 256), 1, 12)
    return (F.conv(hex_digits, 16, 10).cast("bigint") % upper_bound).cast("int")


def _generate_candidate(pass_number: int) -> Column:
    """Generate a candidate surrogate for the row's entity, in the same normalized form as `identity`."""
    kind, identity = F.col("kind"), F.col("identity")
    extra_length = max(pass_number + 1 - _FORMAT_PRESERVING_PASSES, 0)
    is_name, is_card = kind == "name", kind == "card"

    # Preserve a card's first digit, which identifies its network, and an email's top-level domain.
    prefix = F.when(is_card, F.left(identity, F.lit(1))).otherwise("")
    suffix = F.when(
        kind == "email", F.regexp_extract(identity, r"\.[^.]+$", 0)
    ).otherwise("")
    body_length = (
        F.length(identity) - F.length(prefix) - F.length(suffix) - is_card.cast("int")
    )
    body = F.substr(identity, F.length(prefix) + 1, body_length)
    template = F.concat(F.repeat(F.left(body, F.lit(1)), extra_length), body)

    script = F.coalesce(
        *(
            F.when(is_name & identity.rlike(rf"^\p{{Is{name}}}"), name)
            for name in _SYLLABLES
        )
    )
    name_templates = (
        F.when(script == name, syllable * (2 + pass_number))
        for name, syllable in _SYLLABLES.items()
    )
    synthetic_value = F.concat(
        prefix,
        _randomize_characters(F.coalesce(*name_templates, template)),
        F.coalesce(_name_ending(script), suffix),
    )
    return (
        F.when(
            kind == "ipv4", _generate_ip_address(identity, keep_widths=not extra_length)
        )
        .when(is_card, _append_luhn_digit(synthetic_value))
        .otherwise(
            F.coalesce(
                F.when(
                    F.col("attempt") < _CANDIDATES_PER_PASS // 2,
                    _pick_given_name(script),
                ),
                synthetic_value,
            )
        )
    )


def _randomize_characters(template: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class. Hex strings remain valid hex."""
    is_hex = F.col("kind").isin("secret", "ipv6") & F.col("identity").rlike(
        "^[0-9a-f:-]++$"
    )

    def randomize_char(
        char: Column, position: Column, alphabets: dict[str, str]
    ) -> Column:
        alphabet_cases = (
            F.when(char.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        )
        alphabet = F.coalesce(*alphabet_cases, char)
        return F.substr(
            alphabet, _seeded_randint(position, F.length(alphabet)) + 1, F.lit(1)
        )

    def randomize_template(alphabets: dict[str, str]) -> Column:
        return F.array_join(
            F.transform(
                F.split(template, ""),
                lambda char, i: randomize_char(char, i, alphabets),
            ),
            "",
        )

    randomized_hex = randomize_template({r"\d": string.digits, "[a-f]": "abcdef"})
    return F.when(is_hex, randomized_hex).otherwise(randomize_template(_ALPHABETS))


def _matches_gender_and_script(
    script: Column, gender: str | None, script_name: str
) -> Column:
    return (script == script_name) & F.col("gender").eqNullSafe(gender)


def _pick_given_name(script: Column) -> Column:
    """Pick a real given name matching the row's gender and script, or null if the gender is unknown."""
    name_cases = (
        F.when(
            _matches_gender_and_script(script, *group),
            string_array(name.lower() for name in names)[
                _seeded_randint(F.lit(0), len(names))
            ],
        )
        for group, names in personal_data.GIVEN_NAMES.items()
    )
    return F.coalesce(*name_cases)


def _name_ending(script: Column) -> Column:
    ending = F.coalesce(
        *(
            F.when(_matches_gender_and_script(script, *group), ending)
            for group, ending in _NAME_ENDINGS.items()
        )
    )
    is_feminine = F.col("gender").isNull() & F.col("identity").rlike(
        _FEMININE_FAMILY_NAME
    )
    return F.concat(ending, F.when(is_feminine, "а").otherwise(""))


def _generate_ip_address(original: Column, keep_widths: bool) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_randint(position, 256)
        width = F.length(octet)
        return F.element_at(F.lit([1, 10, 100]), width) + _seeded_randint(
            position, F.element_at(F.lit([9, 90, 155]), width)
        )

    return F.array_join(
        F.transform(F.split(original, r"\."), generate_octet).cast("array<string>"), "."
    )


def _append_luhn_digit(digits: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _restore_original_format() -> Column:
    """Format `surrogate` like the original `value`: restore separators for numbers and capitalization otherwise."""
    preceding_digits_sql = "regexp_count(left(value, place), '[0-9]')"
    number_format_sql = f"""concat(
        array_join(transform(split(value, ''), (old, place) ->
            if(old RLIKE '[0-9]', substr(surrogate, {preceding_digits_sql} + 1, 1), old)), ''),
        substr(surrogate, length(identity) + 1))"""
    text_format_sql = """array_join(zip_with(split(surrogate, ''), split(value, ''), (new, old) ->
        if(old != lower(old), upper(new), new)), '')"""
    kind = F.col("kind")
    return (
        F.when(kind.isin(*personal_data.NUMBER_KINDS), F.expr(number_format_sql))
        .when(kind == "name", F.initcap("surrogate"))
        .otherwise(F.expr(text_format_sql))
    )


def _reassemble_texts(segments_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    formatted_df = mentions_df.withColumn("surrogate", _restore_original_format())
    mention_window = Window.partitionBy("row").orderBy("number")
    end_offset = F.sum(F.col("gap") + F.length("label") + F.length("surrogate")).over(
        mention_window
    )
    with_offsets_df = formatted_df.withColumn(
        "start", end_offset - F.length("surrogate")
    )
    changes = F.sort_array(
        F.collect_list(F.struct("start", "kind", "surrogate", "label"))
    ).alias("changes")
    return segments_df.join(
        with_offsets_df.groupBy("row").agg(changes), "row"
    ).selectExpr(
        "doc_id",
        "array_join(zip_with(gaps, changes, (gap, new) -> concat_ws('', gap, new.label, new.surrogate)), '') AS text",
        "transform(changes, new -> struct(new.start, new.kind, new.surrogate)) AS replacements",
    )
