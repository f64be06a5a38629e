"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: assigned values, long opaque tokens and private keys. Most
are checksums, identifiers or placeholders. A forest trained on reviewed findings classifies them
by length, character transitions, dictionary coverage, path and surrounding words. A scan uses only
built-in SQL functions, including for model inference, and requires no shuffle.

Texts are scanned in full. Null and empty texts produce no findings, a null path is treated as
empty, and other columns are ignored. Each input row is scanned independently, regardless of its id.
Findings with a null label are excluded from training, and unless both classes are present, every
candidate is reported as a secret. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.numbers import zero_if_null
from leadflow.functions.rows import evaluate_once
from leadflow.llm.documents import valid_utf8_text
from leadflow.llm.forest import Forest, train_forest
from leadflow.llm.sampling import bounded_sample
from leadflow.llm.staging import materialize

_CONTEXT_CHARS = 48
_PREVIEW_CHARS = 4

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?![a-z]{0,12}:?//)[^\s"'=]{6,}+=*+(?![^\s"'])"""
)
_OPAQUE_TOKEN_PATTERN = (
    r"(?=[\w+/-]{16})(?=.[a-z_+/-]*+[0-9A-Z])[\w+/-]++(?:\.[\w-]{8,}+){0,2}={0,2}"
)
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_OPAQUE_TOKEN_PATTERN})"

# Documented prefixes of well-known credential formats.
_KNOWN_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|eyJ|-----BEGIN)"

# Context keywords that suggest a credential, a harmless identifier or an example value.
_CONTEXT_PATTERNS = {
    "secret": "secret|token|passw(?:or)?d|pwd|key|auth|bearer|credential",
    "harmless": r"commit|revision|sha\d*|md5|hash|digest|checksum|etag|uuid|(?<![a-z])id|order",
    "example": "example|sample|dummy|fake|placeholder",
}

# Path fragments that suggest example files or live configuration.
_PATH_PATTERNS = {
    "example": r"test|spec|fixture|example|sample|docs?/|readme|\.md$|\.lock$",
    "settings": r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem|properties)$",
}

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple("""
    abstract access account and api app application auth base bean build cache change class client
    config connection context controller create current data default delete demo dummy enter env
    environ event example factory fake false field file for from function get handler here http
    index info insert instance item key list load local login manager message method model module
    name new none null number object option param pass password path placeholder private property
    provider public read redacted replace request required resource response sample secret server
    service session set setting store string system test text the this todo token true type update
    url user util value version view with write your
    """.split())


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest (None if training lacked either class) and its feature dictionary."""

    forest: Forest | None
    dictionary: tuple[str, ...] = DICTIONARY


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Return each `candidate` with its `doc_id`, `path`, `start` and `before`/`after` context.

    These are the findings to review and label. `start` is a zero-based character offset.
    """
    matches = evaluate_once(
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    ).alias("matches")
    gaps = evaluate_once(F.split("text", _CANDIDATE_PATTERN)).alias("gaps")
    path_col = F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path")
    lengths = F.transform(
        "matches", lambda match, i: F.length(F.get("gaps", i)) + F.length(match)
    )
    match_index = F.col("number")
    return (
        documents.select("doc_id", path_col, valid_utf8_text().alias("text"))
        .select("*", matches)
        .where(F.size("matches") > 0)
        .select("doc_id", "path", "matches", gaps)
        .select(
            "*",
            evaluate_once(_array_prefix_sums(lengths, F.size("matches"))).alias("ends"),
        )
        .select("*", F.posexplode("matches").alias("number", "candidate"))
        .select(
            "doc_id",
            "path",
            (F.get("ends", match_index) - F.length("candidate")).alias("start"),
            "candidate",
            F.right(F.get("gaps", match_index), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", match_index + 1), F.lit(_CONTEXT_CHARS)).alias(
                "after"
            ),
        )
        # Without a generator here, Spark may copy a document's arrays into each of its finding rows.
        .select(F.inline(F.array(F.struct("*"))))
    )


def train_secret_filter(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary: tuple[str, ...] = DICTIONARY,
    seed: int = 0,
) -> SecretFilter:
    """Train a forest on up to `max_findings` hash-sampled candidates with an `is_secret` label."""
    text_cols = ["candidate", "path", "before", "after"]
    labelled = findings.select(
        *text_cols, F.col("is_secret").cast("int").alias("label")
    ).fillna("")
    sample = materialize(
        bounded_sample(labelled.dropna(), text_cols, max_findings, seed)
    )
    examples = materialize(
        sample.select("label", _build_features(dictionary).alias("values"))
    )
    if examples.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretFilter(train_forest(examples, classifier), dictionary)


def scan_secrets(
    documents: DataFrame, model: SecretFilter, path: str = "source"
) -> DataFrame:
    """Return each candidate's `doc_id`, `path`, `start`, `length`, `probability` and `is_secret`.

    The result can be shared because each candidate is redacted to a short `preview`.
    """
    candidates = find_candidates(documents, path)
    if model.forest is None:
        scored = candidates.withColumn("probability", F.lit(1.0))
    else:
        featurized = candidates.select(
            "*", evaluate_once(_build_features(model.dictionary)).alias("values")
        )
        probability = evaluate_once(model.forest.probability(F.col("values")))
        scored = featurized.select("*", probability.alias("probability"))
    length = F.length("candidate")
    preview_length = F.least(F.lit(_PREVIEW_CHARS), F.floor(length / 5)).cast("int")
    return scored.select(
        "doc_id",
        "path",
        "start",
        length.alias("length"),
        F.concat(F.left("candidate", preview_length), F.lit("…")).alias("preview"),
        "probability",
        (F.col("probability") >= 0.5).alias("is_secret"),
    )


def _build_features(dictionary: tuple[str, ...]) -> Column:
    candidate = F.col("candidate")
    before = F.lower("before")
    after = F.lower("after")
    length = F.greatest(F.length(candidate), F.lit(1))

    def char_fraction(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    word_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    shape_features = [
        length,
        F.size(F.array_distinct(F.split(candidate, ""))),
        *map(char_fraction, ("[0-9]", "[a-z]", "[A-Z]", "[-_./]", "[0-9a-fA-F]")),
        candidate.rlike(_KNOWN_PREFIX_PATTERN),
    ]
    transition_rates = [
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_rate(r"(.)(?=\1)"),
    ]
    # Strip host names so that their parts do not count as context keywords.
    context = F.regexp_replace(F.concat_ws(" ", before, after), r"\w+(?:\.\w+)+", "")
    context_flags = [
        before.rlike(r"""[=:]\s*["']?\z"""),
        before.rlike(r"""["']\z""") & after.rlike(r"""^["']"""),
        before.rlike(r"://[^\s/]+:\z"),
        *(
            before.rlike(rf"(?:{pattern})\w*\W*\z")
            for pattern in _CONTEXT_PATTERNS.values()
        ),
        *(
            context.rlike(rf"\b(?:{pattern})\b")
            for pattern in _CONTEXT_PATTERNS.values()
        ),
    ]
    path_flags = [F.lower("path").rlike(pattern) for pattern in _PATH_PATTERNS.values()]
    features = [
        *shape_features,
        *transition_rates,
        char_fraction(f"(?i){word_pattern}"),
        *path_flags,
        *context_flags,
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _array_prefix_sums(values: Column, size: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes, which keeps long arrays cheap."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda x, i: x + zero_if_null(F.get(sums, i - offset)))

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(size)).cast("int")), values, scan_step
    )
