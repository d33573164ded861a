"""Finding credentials in text, with a random forest that removes false positives.

Every long run of key-like characters is a candidate, and so is whatever is
assigned to a credential's name or sent as a bearer token.  A forest judges it by
its length, its changes between kinds of characters, the share of it that
dictionary words cover, path separators, an issuer's format and the words next
to it.  The fitted
trees become one SQL expression over a document's array of candidates, so
scoring needs no shuffle, join or Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.pieces import joined, literal, taken_apart
from tspanel.llm.storage import checkpointed, read

#: Text that replaces a credential.
MASK = "[SECRET]"
#: Labelled findings that the forest is fitted on, at most.
MAX_FIT_ROWS = 20_000

#: Words that name a credential, and words that name harmless identifiers.
CREDENTIAL_WORDS = "token|secret|password|passwd|passphrase|passwort|contraseña|pwd|api[_-]?key|access[_-]?key|private[_-]?key|secret[_-]?key|credentials?|bearer|auth"
HARMLESS_WORDS = "commit|sha1|sha256|md5|checksum|digest|hash|uuid|guid|revision|order|card|phone|page|version"
#: Words that people put into identifiers and paths.
DICTIONARY = "access|account|admin|client|code|config|data|default|demo|example|file|image|index|info|key|local|main|name|number|page|path|public|sample|server|service|source|static|system|test|time|user|value|version|www"
#: Beginnings of keys that issuers give out.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_|xox[abprs]-|glpat-|AIza[0-9A-Za-z_\-]{35})"
#: A run of 16 or more key-like characters that holds a digit or begins as an issuer's key.
KEY_LIKE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9]|AKIA|gh[pousr]_|sk_live_|xox[abprs]-|glpat-|AIza)[A-Za-z0-9+/_\-]{16,}+={0,2}"
#: A position after an assignment to a credential's name.  The short look back at the sign comes first, as the long one is slow.
_AFTER_NAME = rf"(?<=[=:>]\s{{0,2}}{{quote}})(?<=(?i:{CREDENTIAL_WORDS})[\"']?\s{{0,3}}(?:=>|:=|[=:])\s{{0,2}}{{quote}})"
#: Loops over groups are possessive, as others overflow the stack on long values.
#: Values of any length and characters: in double or single quotes, unquoted up to white space or the next parameter, and after "Bearer".
CANDIDATE = "|".join((
    _AFTER_NAME.replace("{quote}", '"') + r'(?:[^"\\\r\n]++|\\.)++(?=")',
    _AFTER_NAME.replace("{quote}", "'") + r"(?:[^'\\\r\n]++|\\.)++(?=')",
    _AFTER_NAME.replace("{quote}", "") + r"""(?!(?i:bearer|basic)\s)[^\s"'&=:>](?:[^\s"'&.,;:)\]}]++|[.,;:)\]}]++(?=[^\s"'&]|&(?!\w+=))|&(?!\w+=))*+(?<![.,;:)\]}])""",
    r"(?<=[rR]\s)(?<=(?i:\bbearer)\s)[A-Za-z0-9._~+/\-]{8,}+={0,2}",
    KEY_LIKE,
))
#: What stands before a value that is assigned to a credential's name, quoted or not, or sent as a bearer token.
ASSIGNED = rf"(?i)(?:(?:{CREDENTIAL_WORDS})[\"']?\s*(?:=>|:=|[=:])\s*[\"']?|\bbearer\s+)$"
#: Values that stand for a credential or describe it: types, empty values, variables and calls.
PLACEHOLDER = r"(?i)^(?:null|none|nil|undefined|true|false|str|string|int|bool|bytes|text|any|object|required|optional|changeme|x+|\*+|<.*|\$[{(].*|\{\{.*|%[sd(].*|your[ _-].*|[a-z_]+(?:\.[a-z_]+)*+\(.*|[a-z_]+(?:\.[a-z_]+)++)$"
#: Numbers, and paths or names made of words and short numbers.
PLAIN = r"^(?:[0-9+/_\-]+|/?(?:[A-Za-z]{1,15}|[0-9]{1,4})(?:[/_\-]+(?:[A-Za-z]{1,15}|[0-9]{1,4}))++/?)$"

#: SQL of every feature of a candidate ``c`` (before, value, after).
FEATURES = (
    "double(length(c.value))",
    "regexp_count(c.value, {kinds}) / double(length(c.value))",
    "1 - length(regexp_replace(lower(c.value), {dictionary}, '')) / double(length(c.value))",
    "double(regexp_count(c.value, '/') + int(c.before rlike '[/.?&]$') + int(c.after rlike '^[.?&]'))",
    "double(c.before rlike {credential})",
    "double(c.before rlike {harmless})",
    "length(regexp_replace(c.value, '[^0-9]', '')) / double(length(c.value))",
    "double(c.value rlike {issued})",
    "double(c.before rlike {assigned})",
    "double(c.value rlike {placeholder})",
    "double(c.value rlike {plain})",
)
#: Position of the issuer's format among them.
ISSUED_AT = 7


def _features() -> str:
    words = {
        "kinds": literal("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "dictionary": literal(DICTIONARY),
        "credential": literal(rf"(?i)({CREDENTIAL_WORDS})\W{{0,6}}$"),
        "harmless": literal(rf"(?i)({HARMLESS_WORDS})\W{{0,6}}$"),
        "issued": literal(ISSUED),
        "assigned": literal(ASSIGNED),
        "placeholder": literal(PLACEHOLDER),
        "plain": literal(PLAIN),
    }
    return f"array({', '.join(f.format(**words) for f in FEATURES)})"


def with_candidates(df: DataFrame, text: str, found: str, gaps: str) -> DataFrame:
    """``df`` with the candidates of ``text`` as structs (before, value, after)
    in ``found`` and the texts between them in ``gaps``."""
    apart = taken_apart(df, text, CANDIDATE, found, gaps)
    around = F.transform(found, lambda v, i: F.struct(F.right(F.get(gaps, i), F.lit(40)).alias("before"), v.alias("value"), F.left(F.get(gaps, i + 1), F.lit(20)).alias("after")))
    return apart.withColumn(found, around)


def labelled_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Findings (before, value, after, is_secret) labelled by rules of high
    precision.  Keys in an issuer's format, and values assigned to a
    credential's name or sent as a bearer token, are secrets.  Placeholders,
    plain numbers, paths, and values named as harmless are not.  The label of
    any other candidate is null.

    Each finding comes a second time without its neighbours, so that the
    forest also learns to judge a value by itself, unless only the neighbours
    tell that it is harmless."""
    # Stored, as the texts would else be searched again for each label and copy.
    rows = checkpointed(with_candidates(docs.select(F.col(text).alias("text")), "text", "found", "gaps").select(F.explode("found").alias("c")).select("c.*").distinct())
    value, before = F.col("value"), F.col("before")
    by_value = F.when(value.rlike(ISSUED), 1).when(value.rlike(PLACEHOLDER), 0)
    named = before.rlike(rf"(?i)({HARMLESS_WORDS})\W{{0,6}}$")
    label = F.coalesce(by_value, F.when(before.rlike(ASSIGNED), 1).when(value.rlike(PLAIN) | named, 0))
    marked = rows.withColumn("is_secret", label)
    telling = (F.col("is_secret") == 1) | value.rlike(PLACEHOLDER) | value.rlike(PLAIN)
    alone = marked.where(telling).select(F.lit("").alias("before"), "value", F.lit("").alias("after"), "is_secret").distinct()
    return marked.unionByName(alone)


def _as_sql(lines: list[str]) -> str:
    """SQL of the tree that Spark printed in ``lines`` (consumed from the front)."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])}D"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _as_sql(lines)
    lines.pop(0)  # the matching "Else"
    return f"if(f[{feature}] <= {bound}D, {low}, {_as_sql(lines)})"


def fit(findings: DataFrame, max_rows: int = MAX_FIT_ROWS, trees: int = 15, depth: int = 5) -> str:
    """SQL for the share of trees that call a finding with features ``f`` a
    secret (1 for an issuer's format, however rare it is), fitted on at most ``max_rows`` of the labelled ``findings`` of
    each class, chosen by hash.  With findings of one class only, or none,
    the answer is that class, or 0."""
    known = findings.where("is_secret is not null and value is not null").fillna("", ["before", "after"])
    order = F.xxhash64("value", "before", "after")
    parts = [known.where(F.col("is_secret") == k).orderBy(order).limit(max_rows) for k in (0, 1)]
    rows = parts[0].unionByName(parts[1]).select(F.struct("before", "value", "after").alias("c"), F.col("is_secret").cast("double").alias("label"))
    rows = rows.select(array_to_vector(F.expr(_features())).alias("features"), "label").persist()
    try:
        classes = [r.label for r in rows.select("label").distinct().collect()]
        if len(classes) < 2:
            return f"if(f[{ISSUED_AT}] > 0, 1D, {(classes or [0.0])[0]}D)"
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(rows)
    finally:
        rows.unpersist()
    trees_sql = [_as_sql(tree.toDebugString.strip().splitlines()[1:]) for tree in model.trees]
    return f"if(f[{ISSUED_AT}] > 0, 1D, ({' + '.join(trees_sql)}) / {len(trees_sql)})"


def scan(docs: DataFrame, forest: str, text: str = "text", out: str = "findings", masked: str | None = None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every candidate of ``text`` in the array ``out``: value,
    score and is_secret.  ``masked`` names a column for the text with each
    secret replaced by ``MASK`` (null stays null).  Null and empty texts have
    no findings."""
    rows = with_candidates(docs, text, "_found", "_gaps")
    score = f"transform(_found, c -> element_at(transform(array({_features()}), f -> {forest}), 1))"
    rows = rows.withColumn("_scores", F.expr(f"if(size(_found) = 0, array(), {score})"))
    judged = F.zip_with("_found", "_scores", lambda c, s: F.struct(c["value"].alias("value"), s.alias("score"), (s >= threshold).alias("is_secret")))
    rows = rows.withColumn(out, judged)
    if masked:
        shown = F.transform(out, lambda x: F.when(x["is_secret"], MASK).otherwise(x["value"]))
        has_secret = F.exists(out, lambda x: x["is_secret"])
        rows = rows.withColumn(masked, F.when(has_secret, joined(F.col("_gaps"), shown)).otherwise(F.col(text)))
    return rows.drop("_found", "_gaps", "_scores")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` kept true."""
    forest = fit(labelled_findings(docs))
    clean = scan(docs, forest, out="_findings", masked="text").drop("_findings")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and confirmed secrets of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, fit(labelled_findings(docs)))
    secrets = F.transform(F.filter("findings", lambda x: x["is_secret"]), lambda x: x["value"])
    return found.select("doc_id", F.size("findings").alias("n_candidates"), F.size(secrets).alias("n_secrets"), secrets.alias("secrets"))
