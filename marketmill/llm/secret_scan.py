"""Detect credentials in text using regex rules for known formats and a statistical randomness model.

Two first-order Markov models give character transition probabilities: one for random strings, one for ordinary words
and identifiers. A long token that is far more likely under the first is flagged as a secret, regardless of format.
Counting, scanning and redaction use only Spark's built-in functions, and scanning requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import spans
from marketmill.llm.runtime import release_session_memory, whole_text
from marketmill.operators.grouping import alias_columns, summarize

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")
REDACTION_MARKER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}+"
_HEX_PATTERN = "[0-9a-f]{24,}+"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}+"
_MIN_DISTINCT_CHARS = 8
_UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$"

# Markov states, grouped by character class. State 0 represents the start of a token and any other character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_NUM_STATES = len(_ALPHABET) + 1

# Alphabets commonly used for generated keys.
_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    "0123456789abcdef",
)

# Words common in source code identifiers, which the model would not learn from a prose corpus.
_CODE_WORDS = (
    "abstract account application array backup buffer build cache callback check client column config connection "
    "context controller count create data default delete error event exception factory file format function get "
    "handler http index input item java job json key length list lock main manager max message module name network "
    "object option output parse path policy pool provider proxy query queue read request response result retry "
    "schema server service session set size source stream string system table test thread timeout type update user "
    "util value version view window worker write xml zone"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary strings, one per state transition.

    A token is classified as random if its ratios sum to at least `min_ratio` and average at least
    `min_ratio_a_character`.
    """

    log_ratios: tuple[float, ...]
    min_ratio: float = 14.0
    min_ratio_a_character: float = 0.5

    def log_likelihood_ratio(self, token: Column) -> Column:
        ratios = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(ratios, transition),
        )

    def is_random(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_ratio), self.min_ratio_a_character * F.length(token)
        )
        return self.log_likelihood_ratio(token) >= threshold


def _transitions(token: Column) -> Column:
    def encode(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return spans.bind_once(
        F.transform(
            F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET))
        ),
        encode,
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to rows of `token`, `is_random` and an optional `weight` (default 1).

    Rows with a null or an empty token are ignored.
    """
    weight = (
        F.col("weight").cast("double") if "weight" in samples.columns else F.lit(1.0)
    )
    padded_token = F.concat(F.lit(" "), F.col("token"))
    labelled = samples.select(
        F.col("is_random").cast("int"),
        *alias_columns(weight=weight, marked=padded_token),
    )
    starts = F.explode(
        F.when(F.length("marked") > 1, F.sequence(F.lit(1), F.length("marked") - 1))
    )
    positions = labelled.where(
        F.col("is_random").isNotNull() & F.col("weight").isNotNull()
    ).withColumn("start", starts)
    bigrams = positions.withColumn("letters", F.substring("marked", F.col("start"), 2))

    # Aggregate first so that states are looked up once per distinct bigram, not once per character of the corpus.
    bigram_counts = summarize(bigrams, "is_random", "letters", weight=F.sum("weight"))
    transitions = bigram_counts.withColumn(
        "pair", F.get(_transitions(F.col("letters")), 1)
    )
    counts = np.zeros((2, _NUM_STATES**2))
    for is_random, transition, count in summarize(
        transitions, "is_random", "pair", weight=F.sum("weight")
    ).collect():
        counts[is_random, transition] = count
    p_ordinary, p_random = map(
        _estimate_transition_probabilities, counts.reshape(2, _NUM_STATES, _NUM_STATES)
    )
    return RandomnessModel(
        tuple(np.log(p_random / p_ordinary).round(4).ravel().tolist())
    )


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Average the character-level and class-level estimates, so that foreign words aren't classified as random."""
    class_ids = np.repeat(
        np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
    )
    same_class = (class_ids[:, None] == class_ids).astype(float)
    smoothed_counts = counts + 0.1
    class_counts = same_class @ smoothed_counts @ same_class / same_class.sum(axis=0)
    return (
        sum(
            matrix / matrix.sum(axis=1, keepdims=True)
            for matrix in (smoothed_counts, class_counts)
        )
        / 2
    )


def generate_training_samples(
    docs: DataFrame, corpus_weight: float = 200, num_random: int = 6_000
) -> DataFrame:
    """Generate synthetic training samples for a corpus without labelled tokens.

    Negative samples are identifiers in common naming styles, built from the lowercase words of every document and from
    common code words. Positive samples are hash-derived strings in common key alphabets.

    All documents have the same `weight`: 1, scaled down if the total would exceed `corpus_weight`. Without this cap, a
    large prose corpus would outweigh the code words, and identifiers would be misclassified as random.
    """
    spark = docs.sparkSession
    release_session_memory(spark)
    weight = F.lit(min(1.0, corpus_weight / max(docs.count(), 1)))
    corpus_words = F.regexp_extract_all(
        whole_text(), F.lit(r"(?<!\S)[a-z]{2,12}+(?!\S)"), 0
    )
    code_words = F.split(F.lit(_CODE_WORDS), " ")
    sampled_words = F.transform(
        F.sequence(F.lit(1), F.lit(300)),
        lambda i: _pick(code_words, F.xxhash64("id", i)),
    )
    code_samples = spark.range(0, 100, 1, 1).select(sampled_words, F.lit(1.0))
    words = docs.select(*alias_columns(words=corpus_words, weight=weight)).union(
        code_samples
    )

    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(3))
    triples = words.withColumn(
        "parts",
        F.explode(F.transform(starts, lambda start: F.slice("words", start, 3))),
    )
    negatives = triples.select(
        *alias_columns(token=_build_identifier(F.col("parts")), is_random=F.lit(False)),
        "weight",
    )
    return negatives.union(
        _generate_random_strings(spark, num_random).withColumn("weight", F.lit(1.0))
    )


def _pick(choices: Column, index: Column) -> Column:
    return F.get(choices, F.pmod(index, F.size(choices)).cast("int"))


def _build_identifier(parts: Column) -> Column:
    capitalized = F.transform(
        parts, lambda part: F.overlay(part, F.upper(F.left(part, F.lit(1))), 1)
    )
    number = F.pmod(F.xxhash64(parts), F.lit(3000)).cast("string")
    styles = (
        *[F.array_join(parts, separator) for separator in ("", "_", "-", "/")],
        F.upper(F.array_join(parts, "_")),
        F.array_join(capitalized, ""),
        F.concat_ws("", F.get(parts, 0), F.slice(capitalized, 2, 2)),
        F.concat_ws("", capitalized, F.left(number, F.lit(2))),
        F.concat_ws("-", parts, number, F.right(number, F.lit(2))),
    )
    style_index = F.pmod(F.hash(parts), F.lit(len(styles)))
    return F.coalesce(
        *[F.when(style_index == i, style) for i, style in enumerate(styles)]
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    alphabets = spark.range(0, count, 1, 1).withColumn(
        "alphabet", _pick(F.lit(list(_KEY_ALPHABETS)), F.col("id"))
    )
    indices = F.transform(
        F.sequence(F.lit(1), F.lit(40)),
        lambda i: F.pmod(F.xxhash64("id", i), F.length("alphabet")),
    )
    chars = F.transform(
        indices, lambda index: F.substring("alphabet", index.cast("int") + 1, 1)
    )
    return alphabets.select(
        *alias_columns(token=F.array_join(chars, ""), is_random=F.lit(True))
    )


def detect_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return a struct of spans: rule matches (`by_rule`) and random tokens not contained in them (`by_model`)."""

    def classify_assignment(match: Column) -> Column:
        return F.when(
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= 6, "assign"
        )

    def classify_token(token: Column) -> Column:
        # Separator lines and padding don't resemble identifiers either, but they aren't secrets.
        is_diverse = F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        return F.when(
            model.is_random(token) & is_diverse & ~token.rlike(_UUID_PATTERN), "random"
        )

    def scan(content: Column) -> Column:
        def add_model_spans(by_rule: Column) -> Column:
            by_model = spans.drop_contained_spans(
                spans.find_spans(content, _LONG_TOKEN_PATTERN, classify_token), by_rule
            )
            return F.struct(*alias_columns(by_rule=by_rule, by_model=by_model))

        access_key_spans = spans.find_spans(
            content, _ACCESS_KEY_PATTERN, lambda _: F.lit("access")
        )
        hex_spans = spans.find_spans(content, _HEX_PATTERN, lambda _: F.lit("hex"))
        return spans.bind_once(
            F.concat(
                spans.find_spans(content, _ASSIGNMENT_PATTERN, classify_assignment),
                access_key_spans,
                hex_spans,
            ),
            add_model_spans,
        )

    return spans.bind_once(text, scan)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Scan each row's full text and return `doc_id` with the secret spans in `by_rule` and `by_model`.

    The rules match password, secret, token or API key assignments with a value of at least 6 characters, cloud access
    key ids, and runs of at least 24 hexadecimal digits. The model adds random tokens of at least 16 characters, at
    least 8 of them distinct, excluding UUIDs.

    Null text is treated as empty and has no spans. Duplicate rows and rows with null ids are scanned as usual. Other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", detect_secret_spans(whole_text(), model).alias("found")
    ).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each secret in `text` with `REDACTION_MARKER`, keeping all rows and columns.

    Texts without secrets, including nulls, are unchanged.
    """
    secret_spans = spans.bind_once(
        detect_secret_spans(whole_text(), model),
        lambda result: F.concat(result["by_rule"], result["by_model"]),
    )
    return spans.with_updated_text(
        docs,
        spans.redact(whole_text(), secret_spans, lambda _: F.lit(REDACTION_MARKER)),
    )
