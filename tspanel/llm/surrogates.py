"""Replacing personal data with keyed surrogates of the same type and format.

A value's characters move within their own kind: digits to digits, vowels to
vowels, consonants to consonants, in the same script and case.  How far a
character moves depends on the secret key and on all characters before it; a
second pass runs from the other end.  Each pass can be undone with the key, so
two values never collide and the same value is the same everywhere in the
corpus, without a shared table of replacements.  Names move part by part, and
the parts of a name that follows a title are replaced all over its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.pieces import joined, literal, taken_apart
from tspanel.llm.storage import read

#: A group of digits that begins an IP address, a card, or a decimal, date or time does not go on with a phone.
_OTHER_NUMBER = r"(?![ \-]?(?:\d{1,3}(?:\.\d{1,3}){3}|\d{1,2}[.,:]\d|(?:(?:\d{4}[ \-]?){4})+(?!\d|[ \-]\d{4}(?!\d))))"
#: National digits of a phone by country code, where they are always as many.
_FIXED_LENGTHS = {10: "1|7|44|52|57|86|90|91", 9: "27|31|32|33|34|41|48|61|351|380", 8: "45|47|65"}
_FIXED_PHONES = "|".join(rf"(?:{codes})(?:[ \-]?\(?\d\)?){{{n}}}(?!\d)" for n, codes in _FIXED_LENGTHS.items())
#: Phones without a country code: North American, French, Spanish, Russian, and others that begin with 0.
_NATIONAL_PHONES = "|".join((
    r"(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .\-])[2-9]\d{2}[ .\-]\d{4}",
    r"0[1-9](?:[ .\-]\d{2}){4}",
    r"[6-9]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}",
    r"8[ \-]?\(?\d{3}\)?[ \-]?\d{3}[ \-]\d{2}[ \-]\d{2}",
    rf"\(?0[1-9]\d{{1,4}}\)?(?: ?[/\-] ?| )\d{{2,4}}(?:{_OTHER_NUMBER}[ \-]?\d{{2,4}}){{1,3}}",
))
#: Titles before a name, and one part of a name.
_TITLES = r"(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Señora?|Sra?|Madame|Monsieur|Mme|господин|госпожа)\.? ){1,9}"
_NAME_PART = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+){0,9}"

#: What is found, by type; an earlier type wins where two begin together.
#: Repeated groups have a limit (a host name has 127 labels at most), as others overflow the stack on long texts.
PATTERNS = {
    "email": r"(?<![\w.+\-])[\w.+\-]{1,64}+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+){0,125}\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    "phone": rf"(?<![\w+])\+(?:{_FIXED_PHONES}|\d{{1,3}}[ \-]?\(?\d{{2,4}}\)?(?:{_OTHER_NUMBER}[ \-]?\d{{2,4}}){{2,4}})(?!\w)|(?<![\w.,+/\-])(?:{_NATIONAL_PHONES})(?![\w]|[.\-]\d)",
    "card": r"(?<!\w)(?:\d{4}[ \-]?){3}\d{4}(?!\w)",
    "name": rf"(?<!\p{{L}}){_TITLES}{_NAME_PART}(?: {_NAME_PART}){{0,2}}",
}
#: Characters that replace one another.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóú", "äöü", "àèù", "âêîôû", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")


def _type_of(value: str) -> str:
    cases = " ".join(f"WHEN {value} rlike {literal('^(?:' + p + ')$')} THEN '{kind}'" for kind, p in PATTERNS.items())
    return f"CASE {cases} ELSE 'name' END"  # a later mention, without its title


def _moved(value: str, key: str) -> str:
    """SQL of one pass over ``value``."""
    step = f"conv(substr(sha2(concat({literal(key)}, left(v, i - 1)), 256), 1, 8), 16, 10)"
    cases = " ".join(f"WHEN instr('{a}', substr(v, i, 1)) > 0 THEN substr('{a}', int((instr('{a}', substr(v, i, 1)) - 1 + bigint({step})) % {len(a)}) + 1, 1)" for a in ALPHABETS)
    return f"element_at(transform(array({value}), v -> if(v = '', '', array_join(transform(sequence(1, greatest(length(v), 1)), i -> CASE {cases} ELSE substr(v, i, 1) END), ''))), 1)"


def _surrogate(key: str) -> str:
    """SQL of the surrogate of ``e``, a struct (value, kind).

    Kept as they are: an address's last domain label, a phone's country code
    or leading 0, a card's first digit (its network), a name's titles, and the
    last letter of each of its parts, which carries its gender.  An IP address
    moves number by number."""

    def twice(value: str) -> str:
        return f"reverse({_moved(f'reverse({_moved(value, key + chr(49))})', key + chr(50))})"

    kept_start = r"CASE e.kind WHEN 'phone' THEN regexp_extract(e.value, '^(?:\\+\\d{1,3}(?=[ (-])|\\(?0)', 0) WHEN 'card' THEN left(e.value, 1) ELSE '' END"
    kept_end = r"CASE e.kind WHEN 'email' THEN regexp_extract(e.value, '\\.[^.]+$', 0) ELSE '' END"
    middle = f"substr(e.value, length({kept_start}) + 1, length(e.value) - length({kept_start}) - length({kept_end}))"
    octet = f"(int(o) + bigint(conv(substr(sha2(concat({literal(key)}, array_join(slice(split(e.value, '[.]'), 1, n), '.')), 256), 1, 8), 16, 10))) % 256"
    titles = f"regexp_extract(e.value, {literal('^' + _TITLES)}, 0)"
    parts = f"split(substr(e.value, length({titles}) + 1), '(?<=[ -])|(?=[ -])')"
    name = f"concat({titles}, array_join(transform({parts}, p -> concat({twice('left(p, length(p) - 1)')}, right(p, 1))), ''))"
    ip = f"array_join(transform(split(e.value, '[.]'), (o, n) -> string({octet})), '.')"
    return f"CASE e.kind WHEN 'ip' THEN {ip} WHEN 'name' THEN {name} ELSE concat({kept_start}, {twice(middle)}, {kept_end}) END"


def _pattern(text: str) -> Column:
    """What to replace in ``text``: all of ``PATTERNS``, and the parts of the
    names that follow a title in it."""
    always = "|".join(f"(?:{p})" for p in PATTERNS.values())
    names = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PATTERNS["name"]), 0)
    parts = F.flatten(F.transform(names, lambda n: F.split(F.regexp_replace(n, f"^{_TITLES}", ""), "[ -]")))
    known = F.concat(F.lit("(?:"), F.array_join(F.array_distinct(parts), "|"), F.lit(")"))
    mentions = F.concat(F.lit(f"{always}|(?<!\\p{{L}})"), known, F.lit("(?!\\p{L})(?:[ -]"), known, F.lit("(?!\\p{L}))*+"))
    return F.when(known == "(?:)", always).otherwise(mentions)


def pseudonymised(docs: DataFrame, key: str, text: str = "text", out: str = "text", entities: str | None = None) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced in ``out``.

    ``entities`` names a column for an array of (kind, surrogate) in order of
    appearance.  Null stays null; texts without personal data are unchanged."""
    rows = taken_apart(docs.withColumn("_pattern", _pattern(text)), text, F.col("_pattern"), "_values", "_gaps").drop("_pattern")
    kinds = F.expr(f"transform(_values, v -> struct(v AS value, {_type_of('v')} AS kind))")
    rows = rows.withColumn("_values", kinds)
    rows = rows.withColumn("_new", F.expr(f"transform(_values, e -> struct(e.kind AS kind, {_surrogate(key)} AS surrogate))"))
    rows = rows.withColumn(out, F.when(F.size("_values") > 0, joined(F.col("_gaps"), F.col("_new.surrogate"))).otherwise(F.col(text)))
    return (rows.withColumn(entities, F.col("_new")) if entities else rows).drop("_values", "_gaps", "_new")


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymised(docs, key, entities="entities").select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")
