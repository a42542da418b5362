"""Pseudonymise personal data (PII) with format-preserving surrogates, using only DataFrame and SQL functions.

Each distinct entity in the corpus gets a surrogate derived from an HMAC of its value under a secret key:

- given names map to names of the same gender and script, and family names to synthetic names that match likewise.
  The gender of an unknown given name is inferred by majority vote of its preceding titles, or else from its suffix;
- email addresses keep their format, scripts and top-level domain, and equal domains stay equal;
- phone, card and social security numbers keep their length and punctuation. Phone numbers also keep their
  country code, and card numbers keep their network digit and have a valid check digit;
- IBANs keep their country code and letter positions, and have valid check digits;
- IP addresses keep the number of digits in each octet.

A surrogate that collides with a real value in the corpus or with another entity's surrogate is rejected and
regenerated. Distinct entities therefore stay distinct, while all mentions of an entity map to the same
surrogate however they are formatted. If a format runs out of values, later attempts generate longer ones.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from quadrel.functions.sql_text import literal, literals, quoted
from quadrel.llm import personal_data
from quadrel.llm.personal_data import COUNTRY_CODE, SCRIPTS
from quadrel.operators.joins import SizedJoinSide
from quadrel.workspace import materialize

# Inclusive code point range, per Unicode script, for sampling replacement characters in email addresses.
_CHARACTER_RANGES = {
    "Digit": (0x30, 0x39),
    "Latin": (0x61, 0x7A),
    "Greek": (0x3B1, 0x3C1),
    "Cyrillic": (0x430, 0x44F),
    "Hebrew": (0x5D0, 0x5EA),
    "Arabic": (0x627, 0x63A),
    "Devanagari": (0x915, 0x939),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
_FORMAT_PRESERVING_ATTEMPTS = 8
_ENTITIES_TYPE = "array<struct<kind: string, start: long, end: long>>"


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` and add ``entities``: each surrogate's ``kind``, ``start`` and exclusive ``end``.

    Names are detected after a title or an introduction, or by a known given name. Standalone occurrences of
    their words in the same text are then matched too. Texts without PII, including null and empty ones, pass
    through unchanged and are never shuffled. The output is deterministic for a given corpus and key.

    The key is visible in query plans, and the original texts are stored in the shared folder while the job runs.
    """
    may_contain_pii = expr(personal_data.may_contain_personal_data(quoted(text)))
    passthrough_df = docs.filter(~may_contain_pii).withColumn(
        "entities", array().cast(_ENTITIES_TYPE)
    )
    candidate_docs = materialize(
        docs.filter(may_contain_pii).select(
            monotonically_increasing_id().alias("row"),
            expr(personal_data.extract_name_tokens(quoted(text))).alias("names"),
            struct("*").alias("document"),
        )
    )
    original_text = f"document.{quoted(text)}"
    mentions = materialize(_explode_mentions(candidate_docs, original_text))
    surrogates = assign_surrogates(
        mentions.filter("kind IS NOT NULL"), key, gender="gender"
    )
    replacements = _collect_mentions_per_row(
        SizedJoinSide(surrogates).attach_to(mentions, ["kind", "value"], "row")
    )

    segments = f"zip_with({personal_data.split_on_mentions(original_text, 'names')}, found.written, (gap, new) -> concat_ws('', gap, new))"
    spans = "transform(filter(found, one -> one.kind IS NOT NULL), one -> struct(one.kind, one.start, one.end))"
    document = col("document").withField(
        quoted(text), expr(f"coalesce(array_join({segments}, ''), {original_text})")
    )
    document = document.withField(
        "entities", expr(f"coalesce({spans}, array())").cast(_ENTITIES_TYPE)
    )
    pseudonymised_df = (
        candidate_docs.join(replacements, "row", "left")
        .select(document.alias("document"))
        .select("document.*")
    )
    return passthrough_df.union(pseudonymised_df)


def assign_surrogates(
    entities: DataFrame, key: str, gender: str | None = None
) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that differs from every real value.

    The optional ``gender`` column holds each row's vote: 0 for female, 1 for male, or null. Ties resolve to female.
    """
    gender_votes = col(quoted(gender)) if gender else lit(None).cast("int")
    pending_df = materialize(
        entities.groupBy("kind", "value").agg(
            (avg(gender_votes) <= 0.5).alias("is_female")
        )
    )
    reserved_df = pending_df.select(col("value").alias("surrogate"))
    assigned_dfs = []
    for attempt in count():
        candidates_df = _propose_surrogates(pending_df, key, attempt).unionByName(
            reserved_df, allowMissingColumns=True
        )
        deduplicated_df = candidates_df.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("winner"),
            bool_or(isnull("value")).alias("is_taken"),
        )
        accepted_df = deduplicated_df.filter("NOT is_taken").select(
            "winner.*", "surrogate"
        )
        attempt_df = materialize(
            pending_df.join(accepted_df, ["kind", "value"], "left")
        )
        assigned_dfs.append(
            attempt_df.filter("surrogate IS NOT NULL").select(
                "kind", "value", "surrogate"
            )
        )
        pending_df = attempt_df.filter("surrogate IS NULL").drop("surrogate")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))


def _explode_mentions(candidate_docs: DataFrame, text: str) -> DataFrame:
    """Return one row per mention, with its index in the text (``place``) and the length of the preceding ``gap``."""
    kind = personal_data.classify_mention("one", "names", "firsts")
    gender = personal_data.infer_gender("one", "firsts")
    mention_struct = f"struct(length(gap) AS gap, one AS mention, {kind} AS kind, {gender} AS gender)"
    mentions = personal_data.extract_mentions(text, "names")
    gaps = personal_data.split_on_mentions(text, "names")
    mention_array = f"zip_with({mentions}, {gaps}, (one, gap) -> {mention_struct})"
    first_names_df = candidate_docs.withColumn(
        "firsts", expr(personal_data.extract_first_names(text, "names"))
    )
    exploded_df = first_names_df.selectExpr(
        "row", f"posexplode({mention_array}) AS (place, found)"
    )
    flattened_df = exploded_df.select("row", "place", "found.*").filter(
        "mention IS NOT NULL"
    )
    return flattened_df.withColumn(
        "value", expr(personal_data.normalise_mention("mention", "kind"))
    )


def _collect_mentions_per_row(mentions: DataFrame) -> DataFrame:
    """Collect each text's mentions in order into ``found``, with their replacement (``written``), kind and span."""
    formatted_df = mentions.withColumn("written", expr(_format_like_mention()))
    end_offset = F.sum(col("gap") + length("written")).over(
        Window.partitionBy("row").orderBy("place")
    )
    spans_df = formatted_df.withColumn("end", end_offset).withColumn(
        "start", col("end") - length("written")
    )
    sorted_mentions = sort_array(
        collect_list(struct("place", "written", "kind", "start", "end"))
    )
    return spans_df.groupBy("row").agg(sorted_mentions.alias("found"))


def _format_like_mention() -> str:
    """Build SQL that formats ``surrogate`` with the casing, punctuation and country code of ``mention``."""
    country_code_pattern = literal(COUNTRY_CODE)
    punctuation = (
        f"split(regexp_replace(mention, {country_code_pattern}, ''), '[0-9A-Z]')"
    )
    punctuated = f"zip_with({punctuation}, split(surrogate, ''), (signs, digit) -> concat_ws('', signs, digit))"
    case_matched = "zip_with(split(surrogate, ''), split(mention, ''), (new, old) -> if(old != lower(old), upper(new), new))"
    return f"""CASE
        WHEN kind IS NULL THEN mention
        WHEN kind = 'ip_address' THEN surrogate
        WHEN kind = 'email' THEN array_join({case_matched}, '')
        WHEN kind = 'iban' THEN array_join({punctuated}, '')
        WHEN kind IN ('card', 'ssn', 'phone') THEN regexp_extract(mention, {country_code_pattern}, 0) || array_join({punctuated}, '')
        WHEN mention = upper(mention) THEN upper(surrogate)
        ELSE array_join(transform(split(surrogate, '-'), word -> initcap(word)), '-')
    END"""


def _propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` per entity from ``seed``, the HMAC of the entity and attempt number."""
    extra_digits = _random_digits(
        f"{max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS):d}", "'extra'"
    )
    first_digit = f"if(value LIKE '0%', '0', string(2 + {_random_index(7, '-1')}))"
    number = f"{first_digit} || {_random_digits('length(value) - 1')} || {extra_digits}"
    card_payload = (
        f"left(value, 1) || {_random_digits('length(value) - 2')} || {extra_digits}"
    )
    exprs_by_kind = {
        "email": _generate_email(extra_digits),
        "iban": _generate_iban(),
        "card": f"{card_payload} || (10 - {personal_data.luhn_remainder(f'{card_payload} || 0')}) % 10",
        "ssn": number,
        "phone": number,
        "ip_address": f"{_generate_ip_address(keep_widths=attempt < _FORMAT_PRESERVING_ATTEMPTS // 2)} || {extra_digits}",
        "given_name": _generate_given_name(n_words=1 + attempt // 2),
        "family_name": _generate_family_name(n_syllables=2 + attempt // 2),
    }
    seeded_df = entities.selectExpr(
        "kind",
        "value",
        "is_female",
        _hmac(key, f"concat_ws(':', kind, value, {attempt:d})") + " AS seed",
        _hmac(key, "substring_index(value, '@', -1)") + " AS domain_seed",
    )
    cases = " ".join(
        f"WHEN {literal(kind)} THEN {surrogate}"
        for kind, surrogate in exprs_by_kind.items()
    )
    return seeded_df.selectExpr("kind", "value", f"CASE kind {cases} END AS surrogate")


def _generate_email(extra_digits: str) -> str:
    def randomise_chars(part: str, seed: str) -> str:
        code_points = {
            script: f"{low} + {_random_index(high - low + 1, 'place', seed)}"
            for script, (low, high) in _CHARACTER_RANGES.items()
        }
        cases = " ".join(
            f"WHEN old RLIKE {literal(rf'\p{{Is{script}}}')} THEN {code_point}"
            for script, code_point in code_points.items()
        )
        new_char = f"decode(unhex(lpad(hex(CASE {cases} ELSE {code_points['Latin']} END), 4, '0')), 'UTF-16BE')"
        return f"array_join(transform(split({part}, ''), (old, place) -> if(instr('._%+-', old) > 0, old, {new_char})), '')"

    local_part = "substring_index(value, '@', 1)"
    domain_labels = "regexp_extract(value, '@(.*[.])')"
    tld = "substring_index(value, '.', -1)"
    return f"{randomise_chars(local_part, 'seed')} || {extra_digits} || '@' || {randomise_chars(domain_labels, 'domain_seed')} || {tld}"


def _generate_iban() -> str:
    new_char = f"char(if(old < 'A', ascii('0') + {_random_index(10, 'place')}, ascii('A') + {_random_index(26, 'place')}))"
    account = f"array_join(transform(split(substr(value, 5), ''), (old, place) -> {new_char}), '')"
    remainder = personal_data.iban_remainder(f"left(value, 2) || '00' || {account}")
    return f"left(value, 2) || lpad(string(98 - {remainder}), 2, '0') || {account}"


def _generate_ip_address(keep_widths: bool) -> str:
    octets_by_width = f"array(1 + {_random_index(9, 'place')}, 10 + {_random_index(90, 'place')}, 100 + {_random_index(155, 'place')})"
    octet = (
        f"{octets_by_width}[length(old) - 1]"
        if keep_widths
        else f"1 + {_random_index(254, 'place')}"
    )
    return f"array_join(transform(split(value, '[.]'), (old, place) -> string({octet})), '.')"


def _generate_given_name(n_words: int) -> str:
    cases = []
    for script in SCRIPTS:
        known_names = [names.split() for names in script.given_names]
        female, male = (
            ", ".join(_random_choice(names, str(i)) for i in range(n_words))
            for names in known_names
        )
        is_known = f"value IN ({literals(known_names[0] + known_names[1])})"
        inferred_female = (
            f"coalesce(is_female, value RLIKE {literal(script.female_given_pattern)})"
        )
        is_female = (
            f"if({is_known}, value IN ({literals(known_names[0])}), {inferred_female})"
        )
        name = f"if({is_female}, concat_ws('-', {female}), concat_ws('-', {male}))"
        cases.append(f"WHEN value RLIKE {literal(script.pattern)} THEN {name}")
    return f"CASE {' '.join(cases)} END"


def _generate_family_name(n_syllables: int) -> str:
    cases = []
    for script in SCRIPTS:
        letter_sets = [script.consonants, script.vowels] * n_syllables
        letters = [
            _random_choice(options, str(i)) for i, options in enumerate(letter_sets)
        ]
        female, male = (
            _random_choice(suffixes.split(), "-1") for suffixes in script.family_endings
        )
        suffix = (
            f"if(value RLIKE {literal(script.female_family_pattern)}, {female}, {male})"
        )
        cases.append(
            f"WHEN value RLIKE {literal(script.pattern)} THEN concat({', '.join(letters)}, {suffix})"
        )
    return f"CASE {' '.join(cases)} END"


def _random_index(n_options: int, salt: str, seed: str = "seed") -> str:
    """Build SQL for a pseudorandom integer in ``[0, n_options)``. Different salts give independent values."""
    return f"int(pmod(xxhash64({seed}, {salt}), {n_options:d}))"


def _random_choice(options: Sequence[str], salt: str) -> str:
    return f"array({literals(options)})[{_random_index(len(options), salt)}]"


def _random_digits(n_digits: str, salt: str = "'digit'") -> str:
    digit = _random_index(10, f"{salt}, digit_number")
    return f"array_join(transform(array_repeat(0, {n_digits}), (blank, digit_number) -> string({digit})), '')"


def _hmac(key: str, message: str) -> str:
    """Build SQL for the hex-encoded HMAC-SHA-256 (RFC 2104) of ``message``."""
    secret = (
        key.encode()
        if len(key.encode()) <= 64
        else hashlib.sha256(key.encode()).digest()
    )
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in secret.ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha2(concat(X'{outer_key}', unhex(sha2(concat(X'{inner_key}', binary({message})), 256))), 256)"
